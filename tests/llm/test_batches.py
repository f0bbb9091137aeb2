"""Test that results are independent of partitioning, Arrow batching and slicing."""

import pyarrow as pa
import pytest

from bunchwatch.llm import batches, jobs
from bunchwatch.llm.pieces import encode_pieces
from bunchwatch.llm.sentence_spans import remove_repeated_spans
from bunchwatch.llm.tokens import tokenizer_file
from bunchwatch.session import default_settings
from tests.compare import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, generate_prose


def test_slices_are_bounded_and_preserve_all_rows():
    texts = pa.array([None, "x" * 3 * batches.SLICE_SIZE, *["y" * 100_000] * 100, ""])
    slices = list(batches._slices(texts))
    assert pa.concat_arrays(slices) == texts
    assert (
        sorted(text_slice.nbytes for text_slice in slices)[-2]
        < 1.1 * batches.SLICE_SIZE
    )


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_spans,
        lambda docs: encode_pieces(docs, tokenizer_file(jobs.PIECE_MODEL)),
    ],
)
def test_results_are_independent_of_partitioning_and_batch_size(spark, operator):
    docs = make_docs_df(
        spark,
        [*EDGE_CASE_TEXTS, *(generate_prose(n % 9, 5 + n % 4) for n in range(40))],
    )
    expected = to_sorted_rows(operator(docs.coalesce(1)))
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert to_sorted_rows(operator(docs.repartition(3))) == expected


def test_worker_batches_do_not_exceed_slice_size(spark):
    def get_buffer_sizes(texts):
        return [[texts.get_total_buffer_size()] * len(texts)]

    spark.conf.unset(batches.BATCH_BYTES_SETTING)
    docs = spark.range(2000, numPartitions=1).selectExpr("rpad(id, 10000, 'x') AS text")
    sizes = (
        batches.with_arrow_columns(docs, get_buffer_sizes, "size long")
        .select("size")
        .collect()
    )
    assert len(sizes) == 2000 and max(row.size for row in sizes) <= batches.SLICE_SIZE


def test_configured_batch_size_is_not_overridden(spark):
    spark.conf.unset(batches.BATCH_BYTES_SETTING)
    with default_settings(spark, {batches.BATCH_BYTES_SETTING: "12345"}):
        batches.apply_arrow_udf(lambda texts: [texts], "copy string", "text")
        assert spark.conf.get(batches.BATCH_BYTES_SETTING) == "12345"
