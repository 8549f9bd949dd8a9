"""Test the built-in jobs and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import struct
import zlib
from collections import defaultdict
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    with_extra_columns,
    documents,
    replace_random_words,
    generate_text,
    read_column_by_id,
)
from tests.support import assert_same_rows, parametrize_jobs
from tidemark.llm import jobs
from tidemark.llm.__main__ import JOBS, main
from tidemark.llm.tables import COLUMNS

BENCHMARK_ITEM = generate_text("item", 30)
# The PII in these texts is synthetic.
SYNTHETIC_DOCS = {
    20: generate_text(20, 300),
    21: generate_text(20, 300),
    22: replace_random_words(generate_text(20, 300), 0, 2),
    23: f"{generate_text(23, 50)} {BENCHMARK_ITEM}",
    24: f"{generate_text(24, 50)} 10.1.2.3 é +1 (555) 010-9999 or 4111111111111111, x@y.example token=abc123def",
}
CORPUS_FIXTURES = ("small_tables", "odd_corpus")


def write_corpus(out_dir, schema_dir: str, **tables: list) -> str:
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(f"{schema_dir}/{name}.parquet")),
            out_dir / f"{name}.parquet",
        )
    return str(out_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory, small_tables) -> str:
    urls = [
        None,
        "",
        "a.com/",
        "HTTP://WWW.Example.com/en/?a",
        "x://example.net/es/#",
        "x://net/fr",
        "x://ads.org",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        small_tables,
        documents=(EDGE_CASE_TEXTS | SYNTHETIC_DOCS).items(),
        labels=[(-3, 0, 1), (0, None, None), (20, 1, 0), (999, 0, 1)],
        benchmark=[(1, BENCHMARK_ITEM), (2, None), (3, "")],
        pages=enumerate(urls),
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, small_tables) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), small_tables)


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in COLUMNS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(
            (files("tidemark.llm") / "sql" / f"{query_name}.sql").read_text()
        ).to_arrow_table()


def texts_and_rows(run) -> tuple[dict, dict]:
    texts = read_column_by_id(run.data_dir, "documents", "text")
    rows = run.result.to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    return texts, {row.pop("doc_id"): row for row in rows}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@parametrize_jobs([jobs.document_shards], *CORPUS_FIXTURES)
def test_shards(run):
    texts, rows = texts_and_rows(run)
    slots_by_shard = defaultdict(list)
    for doc_id, row in rows.items():
        content = (texts[doc_id] or "").encode()
        assert (row["size"], row["text_crc32"] or 0, row["law"]) == (
            len(content) + 8,
            zlib.crc32(content),
            "key",
        )
        assert row["shard"] in range(24) and row["grown_shard"] in (row["shard"], 24)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@parametrize_jobs([jobs.near_duplicate_groups], "medium_tables", "odd_corpus")
def test_near_duplicate_groups(run):
    texts, rows = texts_and_rows(run)
    groups = {
        doc_id: (row["n_shingles"], row["component_id"]) for doc_id, row in rows.items()
    }
    assert groups == brute_force.duplicate_groups(texts, 2)


@parametrize_jobs([jobs.quality_verdicts], "medium_tables", "odd_corpus")
def test_quality_verdicts(run):
    expected = run_reference_sql("quality_counts", run.data_dir)
    assert_same_rows(run.result.select(expected.column_names), expected)
    _, rows = texts_and_rows(run)
    labels = {
        doc_id: label
        for doc_id, label in read_column_by_id(
            run.data_dir, "labels", "quality"
        ).items()
        if doc_id in rows and label is not None
    }
    assert sum(
        rows[doc_id]["kept"] == (label and not rows[doc_id]["base_failed"])
        for doc_id, label in labels.items()
    ) >= 0.99 * len(labels)


@parametrize_jobs([jobs.cross_entropy_scores], "medium_tables")
def test_unlabelled_junk_scores_worse_than_non_duplicate_prose(run):
    texts, rows = texts_and_rows(run)
    unlabelled_ids = (
        texts.keys() - read_column_by_id(run.data_dir, "labels", "quality").keys()
    )
    junk_ids = {
        doc_id
        for doc_id in unlabelled_ids
        if any(texts[doc_id].count(marker) > 10 for marker in ("|", "!!", "%%%"))
    }
    groups = brute_force.duplicate_groups(texts, 2, percent=60)
    duplicate_ids = {
        member
        for doc_id, (_, component_id) in groups.items()
        if doc_id != component_id
        for member in (doc_id, component_id)
    }
    correctly_ranked = [
        rows[junk_id]["score"] > rows[prose_id]["score"]
        for junk_id in junk_ids
        for prose_id in unlabelled_ids - junk_ids - duplicate_ids
    ]
    assert sum(correctly_ranked) > 0.9 * len(correctly_ranked)


@parametrize_jobs([jobs.benchmark_contamination], "medium_tables", "odd_corpus")
def test_contamination(run):
    texts, rows = texts_and_rows(run)
    items = read_column_by_id(run.data_dir, "benchmark", "text").values()
    benchmark_shingles = set().union(
        *(brute_force.shingles(item, 10) for item in items)
    )
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if brute_force.shingles(text, 10) & benchmark_shingles
    }
    assert contaminated_ids and contaminated_ids == {
        doc_id for doc_id, row in rows.items() if row["contaminated"] and row["matches"]
    }


@parametrize_jobs([jobs.token_file_digests], *CORPUS_FIXTURES)
def test_token_file_digests(run):
    texts, rows = texts_and_rows(run)
    start = 0
    for doc_id, ids in sorted(brute_force.token_ids(texts).items()):
        checksum = zlib.crc32(struct.pack(f"<{len(ids) + 1}I", *ids, 1))
        assert rows[doc_id] == {
            "start": start,
            "n_tokens": len(ids) + 1,
            "ids_crc32": checksum,
        }
        start += len(ids) + 1


@parametrize_jobs([jobs.url_verdicts], "medium_tables", "odd_corpus")
def test_url_verdicts(run):
    rows = {row["page_id"]: row for row in run.result.to_pylist()}
    expected = run_reference_sql("site_rule_matches", run.data_dir).to_pylist()
    assert len(expected) == run.result.num_rows
    for page in expected:
        should_block = not page["host"] or any(
            word in page["host"] for word in "casino bets adult pills spam ads".split()
        )
        page["verdict"] = page["verdict"] or ("block" if should_block else "allow")
        assert page.items() <= rows[page["page_id"]].items()


@parametrize_jobs([jobs.personal_data_report], "medium_tables", "odd_corpus")
def test_personal_data_report(run):
    texts, rows = texts_and_rows(run)
    for doc_id, row in rows.items():
        spans = brute_force.base_spans(texts[doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row["base_sha256"] == sha256(serialized_spans) and row[
            "spans"
        ].startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )


@parametrize_jobs([jobs.bpe_digests], *CORPUS_FIXTURES)
def test_bpe_digests(run):
    texts, rows = texts_and_rows(run)
    for doc_id, ids in brute_force.token_ids(texts).items():
        decoded = brute_force.tokenizer().decode(ids, skip_special_tokens=False)
        assert list(rows[doc_id].values()) == [
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decoded),
        ]


@parametrize_jobs([jobs.toxicity_scores], "medium_tables")
def test_toxicity_on_held_out_documents(run):
    _, rows = texts_and_rows(run)
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labels = {
        doc_id: label
        for doc_id, label in read_column_by_id(run.data_dir, "labels", "toxic").items()
        if rows[doc_id]["held_out"]
    }
    for label, min_recall in ((0, 0.95), (1, 0.6)):
        hits = [
            rows[doc_id]["predicted"] == label
            for doc_id in labels
            if labels[doc_id] == label
        ]
        assert sum(hits) >= min_recall * len(hits)


@parametrize_jobs([jobs.cross_entropy_scores, jobs.toxicity_scores], "odd_corpus")
def test_scores_all_edge_case_texts(run):
    assert all(abs(row["score"]) < 30 for row in texts_and_rows(run)[1].values())


@parametrize_jobs([*JOBS.values(), corpus_pipeline.run], "empty_corpus")
def test_empty_input_returns_empty_result(run):
    assert run.result.num_rows == 0 and run.result.num_columns > 2


@parametrize_jobs([corpus_pipeline.run], "medium_tables", "odd_corpus")
def test_pipeline_applies_each_stage(run):
    tables = [pq.read_table(run.out_dir / name) for name, _ in corpus_pipeline.STAGES]
    assert all(
        tuple(table.column_names) == COLUMNS["documents"] for table in tables[:-1]
    )
    filtered, deduplicated, decontaminated, masked, _ = (
        dict(zip(table[0].to_pylist(), table[1].to_pylist())) for table in tables
    )

    texts = read_column_by_id(run.data_dir, "documents", "text")
    passing_ids = {
        doc_id
        for doc_id, text in texts.items()
        if not brute_force.quality_counts(text)["base_failed"]
    }
    assert filtered.keys() <= passing_ids and len(filtered) > 0.85 * len(passing_ids)
    assert deduplicated.keys() == {
        component for _, component in brute_force.duplicate_groups(filtered, 5).values()
    }
    items = list(
        filter(None, read_column_by_id(run.data_dir, "benchmark", "text").values())
    )
    assert (
        decontaminated
        == {
            doc_id: text
            for doc_id, text in deduplicated.items()
            if not any(item in text for item in items)
        }
        != deduplicated
    )

    assert (
        masked.keys() == decontaminated.keys()
        and masked != decontaminated
        and not any(map(brute_force.base_spans, masked.values()))
    )
    assert all(
        masked[doc_id] == text
        for doc_id, text in decontaminated.items()
        if not any(map(str.isdigit, text))
    )
    ids = brute_force.token_ids(masked)
    actual = {
        row["doc_id"]: (row["n_chars"], row["token_ids"])
        for row in run.result.to_pylist()
    }
    assert actual == {
        doc_id: (len(text), ids[doc_id]) for doc_id, text in masked.items()
    }


@pytest.mark.parametrize(("number", "n_rows"), list(enumerate([3, 5, 6, 6, 6])))
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, odd_corpus, number, n_rows
):
    text = generate_text(1, 40)
    docs = documents(
        spark,
        [
            (1, text),
            (1, text),
            (None, generate_text(2, 40)),
            (2, None),
            (3, ""),
            (4, "short"),
        ],
    )
    metadata_types = {"lang": "string", "source": "string", "n_chars": "long"}
    docs = docs.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in metadata_types.items()}
    )
    result = corpus_pipeline.STAGES[number][1](
        spark, with_extra_columns(docs, "kept", "spans", "token_ids"), odd_corpus
    )
    assert (
        result.dtypes[:5] == docs.dtypes
        and result.count() == n_rows
        and index_by_doc_id(result, "text")[1] == text
    )


def test_cli_writes_result(spark, odd_corpus, tmp_path, capsys):
    main(["token_file_digests", "--data", odd_corpus, "--out", str(tmp_path)])
    assert "ids_crc32" in capsys.readouterr().out and list(
        tmp_path.glob("tokens/*.dac")
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(
        EDGE_CASE_TEXTS | SYNTHETIC_DOCS
    )
