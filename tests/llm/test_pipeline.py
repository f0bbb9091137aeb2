"""Tests that each pipeline stage removes its injected defects and preserves clean documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bunchwatch.llm import jobs
from bunchwatch.session import materialize_as_table
from tests.compare import to_sorted_rows
from tests.llm.corpora import generate_low_quality_text, generate_prose

DUPLICATE_PASSAGE = generate_prose("passage", 10)
CLEAN_DOCS = {n: generate_prose(n, 20, ("north", "south")[n % 2]) for n in range(120)}
LOW_QUALITY_DOCS = {n: generate_low_quality_text(n) for n in range(120, 165)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: f"{CLEAN_DOCS[2]} Skve.",
    202: f"{generate_prose(202, 20)} {DUPLICATE_PASSAGE}",
    203: f"{generate_prose(203, 20)} {DUPLICATE_PASSAGE}",
    204: DUPLICATE_PASSAGE,
    205: None,
    206: "",
    207: "1234 5678",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = [
        {
            "doc_id": n,
            "text": text,
            "lang": ("north", "south")[n % 2] if n in CLEAN_DOCS else None,
            "source": None if n % 7 == 0 else "made up",
            "n_chars": len(text or ""),
        }
        for n, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    labels = [
        {"doc_id": n, "quality": int(n in CLEAN_DOCS)}
        for n in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    pq.write_table(pa.Table.from_pylist(documents), corpus_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_each_stage_filters_documents_and_preserves_schema(spark, data_dir):
    docs = jobs.read_table(spark, data_dir, "documents")
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("score", "row", "accepted", "spans")}
    )
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_table(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        rows_by_stage[name] = {row.doc_id: row for row in docs.collect()}

    prose_ids = {*CLEAN_DOCS, 200, 201, 202, 203, 204}
    assert (
        prose_ids
        <= set(rows_by_stage["quality_classifier"])
        <= {*CLEAN_DOCS, *INJECTED_DOCS}
    )
    assert set(rows_by_stage["language_id"]) == prose_ids
    assert set(rows_by_stage["near_dedup"]) == prose_ids - {200, 201}
    final_rows = rows_by_stage["substring_dedup"]
    expected = CLEAN_DOCS | {202: INJECTED_DOCS[202], 203: generate_prose(203, 20)}
    assert {n: row.text for n, row in final_rows.items()} == expected
    assert all(
        row.n_chars == len(row.text) and row[5:] == ("mine",) * 4
        for row in final_rows.values()
    )


def test_full_pipeline_packs_retained_documents(spark, data_dir):
    packed_ids_df = corpus_pipeline.run(spark, data_dir).select("doc_id").distinct()
    assert to_sorted_rows(packed_ids_df) == [(n,) for n in [*CLEAN_DOCS, 202, 203]]


def test_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{data_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
