"""Binary token id storage using directly addressable codes (DACs) for random access by token position.

A store is a folder containing ``part-<n>.dac`` files and a ``manifest`` Parquet table. Documents are sorted by
``doc_id`` across the files, in part number order. Each file is a sequence of self-contained segments of a few megabytes
in the ``flat_arrays`` layout: the magic number, the document ids, their token offsets, and four arrays for each level
of ``addressable_codes``. The manifest lists the segments and is written last, so its presence marks the store as
complete. Executors access the files through ``pyarrow.fs``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64

from tidemark.llm.addressable_codes import AddressableCodes
from tidemark.llm.flat_arrays import pack_arrays, view_arrays
from tidemark.llm.frames import add_cumulative_offset
from tidemark.llm.texts import cache_per_worker, split_words, worker_text
from tidemark.llm.word_codes import (
    ID_LIST_TYPE,
    WordCache,
    drops_whitespace,
    load_tokenizer,
    read_tokenizer,
)
from tidemark.session import repartition_by_keys, get_parallelism
from tidemark.sources.folders import Folder
from tidemark.sources.workspace import dropping_intermediates, materialize

_MAGIC_NUMBER = int.from_bytes(b"TMDAC001", "little")
_SEGMENT_SCHEMA = (
    "part bigint, first_byte bigint, n_bytes bigint, n_docs bigint, n_tokens bigint"
)
_POSITIONS_PER_ZONE = 1 << 20


class _Segment(NamedTuple):
    doc_ids: pa.Array
    edges: np.ndarray
    codes: AddressableCodes


@dropping_intermediates()
def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode each row with the tokenizers library, append ``end_id``, and write a token store to an empty folder.

    An empty text encodes to just ``end_id``. Null document ids sort first, and rows with duplicate ids are all written.
    Returns the manifest, where ``start`` is the position of each segment's first token.
    """
    spark = docs.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty.")
    uri = output_folder.arrow_uri
    get_encoder = cache_per_worker(
        spark, _build_text_encoder, read_tokenizer(tokenizer_file)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            _encode_segment(batch["doc_id"], get_encoder()(batch["text"]), end_id)
            for batch in batches
        )
        if manifest_rows := _write_part(uri, segments):
            yield pa.RecordBatch.from_pylist(manifest_rows)

    sort_keys = ("doc_id", xxhash64("text"))
    texts = docs.select(col("doc_id").cast("long"), worker_text(spark).alias("text"))
    sorted_texts = texts.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest = materialize(
        sorted_texts.mapInArrow(write_partition, _SEGMENT_SCHEMA), "segments"
    )
    add_cumulative_offset(
        manifest, "start", col("n_tokens"), col("part"), ["first_byte"]
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``, including the end id.

    ``ids`` is an array column, or a binary column of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    uri = Folder(spark, folder).arrow_uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            doc_ids, offsets, codes = _open_segment(uri, manifest_row)
            values = codes.decode().astype("<i4")
            if as_bytes:
                token_ids = pa.array(
                    [chunk.tobytes() for chunk in np.split(values, offsets[1:-1])],
                    pa.binary(),
                )
            else:
                token_ids = pa.ListArray.from_arrays(offsets, values)
            columns = [
                doc_ids,
                manifest_row["start"] + offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return repartition_by_keys(read_manifest(spark, folder), "start").mapInArrow(
        read_partition, schema
    )


def fetch_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``position`` and ``token_id`` for each distinct in-range ``position``, without decoding whole segments."""
    spark = positions.sparkSession
    uri = Folder(spark, folder).arrow_uri

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_starts = np.flatnonzero(
                np.diff(batch["start"].to_numpy(), prepend=-1)
            )
            positions_by_segment = np.split(
                batch["position"].to_numpy(), group_starts[1:]
            )
            for manifest_row, token_positions in zip(
                batch.take(group_starts).to_pylist(), positions_by_segment
            ):
                token_ids = _open_segment(uri, manifest_row).codes.take(
                    token_positions - manifest_row["start"]
                )
                yield pa.record_batch(
                    [token_positions, token_ids.astype(np.int32)],
                    ["position", "token_id"],
                )

    position = col("position")
    last_position = col("start") + col("n_tokens") - 1
    zones = sequence(
        floor(col("start") / _POSITIONS_PER_ZONE),
        floor(last_position / _POSITIONS_PER_ZONE),
    )
    segments = read_manifest(spark, folder).withColumn("zone", explode(zones))
    join_condition = (
        floor(position / _POSITIONS_PER_ZONE) == col("zone")
    ) & position.between(col("start"), last_position)
    matched = (
        positions.select(position.cast("long"))
        .distinct()
        .join(segments, join_condition)
    )
    return (
        repartition_by_keys(matched, "zone")
        .sortWithinPartitions(position)
        .mapInArrow(fetch_partition, "position bigint, token_id int")
    )


def _build_text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a batch text encoder. It caches token ids per word if that gives the same ids as encoding whole texts."""
    tokenizer = load_tokenizer(definition)

    def encode(texts: list[str]) -> list[list[int]]:
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    if not drops_whitespace(tokenizer):
        return lambda texts: pa.array(encode(texts.to_pylist()), ID_LIST_TYPE)
    word_cache = WordCache(encode)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        return words.expand(word_cache(words.distinct))

    return encode_by_word


def _encode_segment(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int
) -> _Segment:
    offsets = token_ids.offsets.to_numpy()
    terminated_ids = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)
    return _Segment(
        doc_ids,
        offsets + np.arange(len(offsets)),
        AddressableCodes.encode(terminated_ids),
    )


def _part_name(partition_id: int) -> str:
    return f"part-{partition_id:06d}.dac"


def _write_part(uri: str, segments: Iterator[_Segment]) -> list[dict]:
    """Write this task's part file and return its manifest rows.

    Retries are idempotent: every attempt writes the same bytes to a temporary file, then renames it.
    """
    if (segment := next(segments, None)) is None:
        return []
    task, manifest_rows = TaskContext.get(), []
    filesystem, folder = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_attempt-{task.taskAttemptId()}"
    with filesystem.open_output_stream(temp_path) as stream:
        while segment is not None:
            doc_ids, offsets, codes = segment
            content = pack_arrays(
                [[_MAGIC_NUMBER], doc_ids.drop_null(), offsets, *codes.to_arrays()]
            )
            location = {
                "part": task.partitionId(),
                "first_byte": stream.tell(),
                "n_bytes": len(content),
            }
            manifest_rows.append(
                location | {"n_docs": len(doc_ids), "n_tokens": int(offsets[-1])}
            )
            stream.write(content)
            segment = next(segments, None)
    filesystem.move(temp_path, f"{folder}/{_part_name(task.partitionId())}")
    return manifest_rows


def _open_segment(uri: str, manifest_row: dict) -> _Segment:
    """Open a manifest row's segment, using a memory map for local files and a single range read otherwise."""
    filesystem, folder = fs.FileSystem.from_uri(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        filesystem = fs.LocalFileSystem(use_mmap=True)
    path = f"{folder}/{_part_name(manifest_row['part'])}"
    with filesystem.open_input_file(path) as source:
        source.seek(manifest_row["first_byte"])
        content = source.read_buffer(manifest_row["n_bytes"])
    if len(content) < manifest_row["n_bytes"] or (arrays := view_arrays(content))[
        0
    ].tolist() != [_MAGIC_NUMBER]:
        raise ValueError(
            f"{path} has no whole segment at byte {manifest_row['first_byte']}."
        )
    _, doc_ids, offsets, *levels = arrays
    null_ids = pa.nulls(len(offsets) - 1 - len(doc_ids), pa.int64())
    return _Segment(
        pa.concat_arrays([null_ids, pa.array(doc_ids)]),
        offsets,
        AddressableCodes.from_arrays(levels),
    )
