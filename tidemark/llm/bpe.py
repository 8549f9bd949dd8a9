"""BPE encoding and decoding. Encoding uses a precompiled lexicon of the corpus's frequent words.

Spark counts all words. The most frequent are encoded once and compiled, with their token ids, into a minimal
transducer. Each executor fetches that file once and its workers memory-map it. Words missing from the lexicon fall back
to exact BPE merging, so the ids match the tokenizers library regardless of the lexicon's contents.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
)

from tidemark.llm.flat_arrays import pack_arrays, view_arrays
from tidemark.llm.frames import find_frequency_cutoff, temp_column_name
from tidemark.llm.merges import BpeEncoder
from tidemark.llm.texts import (
    WORD,
    sizes_to_offsets,
    cache_per_worker,
    split_words,
    worker_text,
)
from tidemark.llm.transducer import Transducer
from tidemark.llm.word_codes import (
    WordCache,
    encode_missing_words,
    load_tokenizer,
    read_tokenizer,
)
from tidemark.sources.folders import Folder
from tidemark.sources.workspace import (
    dropping_intermediates,
    materialize,
    resolve_output_folder,
)

_MAX_ENTRY_BYTES = 64


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer definition and the name of the compiled lexicon file distributed to the application's executors."""

    definition: str
    file_name: str

    def encode(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """Add ``token_ids``, without special tokens. If ``decoded`` is set, also add that column in the same pass."""
        spark = docs.sparkSession
        get_encoder = cache_per_worker(
            spark, _build_encoder, self.definition, self.file_name
        )
        get_decoder = cache_per_worker(spark, _build_decoder, self.definition)

        @arrow_udf("token_ids array<int>, decoded string")
        def encode_batch(texts: pa.Array) -> pa.Array:
            ids = get_encoder()(texts)
            decoded_texts = (
                get_decoder()(ids) if decoded else pa.nulls(len(ids), pa.string())
            )
            return pa.StructArray.from_arrays(
                [ids, decoded_texts], ["token_ids", "decoded"]
            )

        temp_col = temp_column_name("coded")
        output_cols = ("token_ids", "decoded") if decoded else ("token_ids",)
        docs = docs.withColumn(temp_col, encode_batch(worker_text(spark)))
        return docs.withColumns(
            {name: col(temp_col)[name] for name in output_cols}
        ).drop(temp_col)


def compile_lexicon(
    docs: DataFrame, tokenizer_file: str | None = None, max_words: int = 100_000
) -> Lexicon:
    """Compile up to ``max_words`` of the most frequent repeated words into a lexicon file in the shared folder."""
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_file)
    encoder = BpeEncoder(definition)
    words = _frequent_words(docs, max_words)
    transducer = Transducer.compile(dict(zip(words, encoder.encode_words(words))))

    # Executors that join later fetch every added file, so this file must outlive the job.
    output_dir = Folder(spark, resolve_output_folder(spark, None, "lexicon"))
    file_name = f"lexicon-{uuid.uuid4().hex}.fst"
    filesystem, dir_path = fs.FileSystem.from_uri(output_dir.arrow_uri)
    filesystem.create_dir(dir_path)
    with filesystem.open_output_stream(f"{dir_path}/{file_name}") as stream:
        stream.write(pack_arrays(transducer))
    spark.sparkContext.addFile(f"{output_dir.uri}/{file_name}")
    return Lexicon(definition, file_name)


def decode_tokens(df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. Null and unknown ids are skipped."""
    get_decoder = cache_per_worker(
        df.sparkSession, _build_decoder, read_tokenizer(tokenizer_file)
    )

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return get_decoder()(ids)

    return df.withColumn("decoded", decode_batch("token_ids"))


@dropping_intermediates()
def _frequent_words(docs: DataFrame, max_words: int) -> list[str]:
    words = docs.select(explode(regexp_extract_all("text", lit(WORD), 0)).alias("word"))
    counts = (
        words.filter(octet_length("word") <= _MAX_ENTRY_BYTES).groupBy("word").count()
    )
    counts = materialize(counts.filter("count > 1"), "words")
    return (
        counts.filter(col("count") > find_frequency_cutoff(counts, max_words))
        .select("word")
        .toArrow()[0]
        .to_pylist()
    )


def _build_encoder(
    definition: str, file_name: str
) -> Callable[[pa.Array], pa.ListArray]:
    transducer = Transducer(
        *view_arrays(np.memmap(SparkFiles.get(file_name), mode="r"))
    )
    fallback_encoder = WordCache(BpeEncoder(definition).encode_words)

    def encode(texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        return words.expand(
            encode_missing_words(
                words.distinct, *transducer.look_up(words.distinct), fallback_encoder
            )
        )

    return encode


def _build_decoder(definition: str) -> Callable[[pa.ListArray], pa.Array]:
    """Build a function that maps ids to tokens and joins them with the tokenizer's decoder, or spaces if it has none."""
    config = json.loads(definition)
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    lookup_table = pa.array(
        [None, *map(id_to_token.get, range(max(id_to_token) + 2))], pa.string()
    )
    decoder = load_tokenizer(definition).decoder if config["decoder"] else None

    def decode(ids: pa.ListArray) -> pa.Array:
        tokens = lookup_table.take(
            ids.flatten().fill_null(-1).to_numpy().clip(-1, len(lookup_table) - 2) + 1
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        n_skipped = np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        lists = pa.ListArray.from_arrays(offsets - n_skipped, tokens.drop_null())
        return (
            pa.array(map(decoder.decode, lists.to_pylist()), pa.string())
            if decoder
            else pc.binary_join(lists, " ")
        )

    return decode
