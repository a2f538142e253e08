"""End-to-end tests for the jobs and the corpus pipeline."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chartfold.llm import jobs
from chartfold.llm.__main__ import main
from chartfold.llm.corpus import bounded_sample, select_texts
from tests.llm.samples import documents, edge_case_rows
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_parquet_rows,
    collect_tuples,
)

PREDICTION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    jobs.toxicity_scores: PREDICTION_SCHEMA,
    jobs.quality_scores: PREDICTION_SCHEMA,
    jobs.exact_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean",
    jobs.near_duplicates: "doc_id bigint, class_id bigint, class_size bigint, kept boolean",
    jobs.byte_bpe_round_trip: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256",
    jobs.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    jobs.balanced_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int",
    jobs.language_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint",
    jobs.stored_token_ids: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    jobs.packed_sequences: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32",
}


@pytest.fixture(scope="module")
def corpus(data_dir):
    names = ("documents", "labels")
    return {
        name: pq.read_table(data_dir / "sf0.001" / f"{name}.parquet") for name in names
    }


def write_corpus(folder, **tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", LEADING_COLUMNS, ids=lambda job: job.__name__)
def test_job_returns_expected_schema_and_ids(spark, data_dir, corpus, job):
    result = job(spark, str(data_dir / "sf0.001"))
    assert ", ".join(map(" ".join, result.dtypes)).startswith(LEADING_COLUMNS[job])
    all_ids = corpus["documents"]["doc_id"].to_pylist()
    expected = range(0, 500, 50) if job is jobs.nearest_embeddings else all_ids
    assert {row[0] for row in collect_tuples(result)} == set(expected)


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, data_dir, corpus, tmp_path, job):
    flipped_labels = [
        (
            row | {"toxic": 1 - row["toxic"], "quality": 1 - row["quality"]}
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            else row
        )
        for row in corpus["labels"].to_pylist()
    ]
    folder = write_corpus(
        tmp_path, **corpus | {"labels": pa.Table.from_pylist(flipped_labels)}
    )
    assert_same_rows(
        collect_tuples(job(spark, folder)),
        collect_tuples(job(spark, str(data_dir / "sf0.001"))),
    )


def test_cli_runs_job(spark, data_dir, tmp_path):
    main(
        [
            "stored_token_ids",
            "--tables",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    num_tokens = sum(row["n_tokens"] for row in read_parquet_rows(tmp_path / "result"))
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("tokens/*.bin"))
        == 2 * num_tokens
        > 0
    )


def test_select_texts_replaces_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.range(1).selectExpr("id AS doc_id", "string(x'61ff62') AS text")
    assert collect_tuples(select_texts(invalid_df)) == [(0, "a\ufffdb")]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_tuples(bounded_sample(spark.range(0, 5000, 1, num_partitions), 100))
        for num_partitions in (1, 7)
    ]
    assert len(samples[0]) == 100 and samples[0] == samples[1]


def test_pipeline_drops_toxic_low_quality_and_duplicate_documents(
    spark, corpus, tmp_path
):
    clean_ids = {
        row["doc_id"]
        for row in corpus["labels"].to_pylist()
        if row["quality"] > row["toxic"]
    }
    rows = corpus["documents"].to_pylist()
    longest_text = max(
        (row["text"] for row in rows if row["doc_id"] in clean_ids), key=len
    )
    # Synthetic data: a clean text, then toxic, low-quality, exact- and near-duplicate variants.
    clean_text = " ".join(longest_text.split(" ")[400::-1])
    variants = [
        clean_text,
        "You stupid idiot, you moron. " * 3 + " ".join(clean_text.split(" ")[::2]),
        "!! ".join(clean_text.upper().split()),
        clean_text.replace(" ", "  ", 3),
        clean_text + " One more.",
    ]
    injected_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(variants, 9000)
    ]
    table = pa.Table.from_pylist(rows + injected_rows, corpus["documents"].schema)
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, **corpus | {"documents": table})
    )
    output_ids = {row["doc_id"] for row in collect_dicts(packed_df)}
    assert {doc_id for doc_id in output_ids if doc_id >= 9000} == {9000}
    assert len(output_ids & clean_ids) > 0.85 * len(clean_ids)


def test_stages_handle_edge_cases_and_preserve_schema(spark, data_dir):
    docs = documents(spark, edge_case_rows())
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs, str(data_dir / "sf0.001"))
        assert filtered_df.dtypes == docs.dtypes
        assert set(collect_tuples(filtered_df)) <= set(collect_tuples(docs))
    assert {row[0] for row in collect_tuples(packing_stage(spark, docs, ""))} == {
        doc_id for doc_id, _ in edge_case_rows()
    }


def test_pipeline_handles_empty_tables(spark, corpus, tmp_path):
    folder = write_corpus(
        tmp_path, **{name: table[:0] for name, table in corpus.items()}
    )
    assert collect_tuples(corpus_pipeline.run(spark, folder)) == []
