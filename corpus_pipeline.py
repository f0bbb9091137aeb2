"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. The two classifiers are
trained on the labelled documents in the data directory ``sf_dir``. All stages but the last preserve
their input columns. See the underlying operators for how null, empty and duplicate rows are
handled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunchwatch.llm import jobs
from bunchwatch.llm.language import identify_languages
from bunchwatch.llm.near_duplicates import drop_near_duplicates
from bunchwatch.llm.packing import pack_documents
from bunchwatch.llm.quality_model import score_quality
from bunchwatch.llm.sentence_spans import remove_repeated_spans
from bunchwatch.llm.tokens import tokenizer_file
from bunchwatch.session import materialize_as_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = score_quality(
        _with_original_row(docs), jobs.train_quality_model(spark, sf_dir)
    )
    return scored.where("predicted = 1").select("row.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, an unknown language or a low-confidence prediction."""
    predictions = identify_languages(
        _with_original_row(docs), jobs.train_language_model(spark, sf_dir)
    )
    return predictions.where("accepted").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates using five-word shingles, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate sentence spans and drop documents that become empty as a result."""
    deduplicated = remove_repeated_spans(_with_original_row(docs)).where(
        "n_removed_chars = 0 OR text != ''"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return deduplicated.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their pieces into sequences of up to 2048 tokens."""
    pieces = pack_documents(docs, tokenizer_file(jobs.BYTE_BPE))
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_language),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing a table between stages."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in ``row`` so they cannot be overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
