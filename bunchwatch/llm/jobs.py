"""Batch jobs that run each operator over a full table in a data directory."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunchwatch.llm import quality_rules, warc
from bunchwatch.llm.byte_network import ByteNetwork
from bunchwatch.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from bunchwatch.llm.minhash import CirculantMinHash
from bunchwatch.llm.near_duplicates import find_near_duplicates
from bunchwatch.llm.packing import pack_documents
from bunchwatch.llm.pieces import encode_pieces
from bunchwatch.llm.quality_model import fit_quality_model, score_quality
from bunchwatch.llm.sentence_spans import remove_repeated_spans
from bunchwatch.llm.tokens import tokenizer_file
from bunchwatch.llm.top_k import quantize, search_top_k
from bunchwatch.session import materialize_as_table, get_shared_dir
from bunchwatch.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return whether a document is in the holdout set, the third excluded from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the training split of the documents."""
    return fit_language_model(
        read_table(spark, data_dir, "documents").where(~held_out())
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the training split of the labels."""
    labels_df = read_table(spark, data_dir, "labels").where(~held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels_df)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components by word-bigram Jaccard similarity >= 0.8."""
    docs_df = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs_df, CirculantMinHash(shingle_words=2))


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory, then read them back and list them."""
    folder = folder or f"{get_shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.list_pages(warc.read_warc(spark, folder))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and flag those in the holdout set."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return identify_languages(docs_df, train_language_model(spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate text spans across the corpus, keeping the first occurrence of each."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece with a checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    return pack_documents(docs_df, tokenizer_file(BYTE_BPE, tokenizer_dir)).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist each document's quality metrics and failed rules, then apply the current policy."""
    docs_df = read_table(spark, data_dir, "documents")
    metrics_df = materialize_as_table(quality_rules.compute_quality_metrics(docs_df))
    result_df = quality_rules.apply_policy(metrics_df).withColumn(
        "base_failed", ~F.expr(quality_rules.BASE.keeps())
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return result_df.select(
        *leading_cols, *(c for c in result_df.columns if c not in leading_cols)
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents the current policy would keep with each quality rule disabled in turn."""
    docs_df = read_table(spark, data_dir, "documents")
    return quality_rules.ablate_rules(quality_rules.compute_quality_metrics(docs_df))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and report whether the round trip is lossless."""
    model_file = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs_df, model_file, verify=True).selectExpr(
        "doc_id", "ids", "bigint(array_size(ids)) AS n_tokens", "lossless"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors_df = quantize(read_table(spark, data_dir, "embeddings"))
    return search_top_k(vectors_df.where("vec_id % 20 = 0"), vectors_df, k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document and flag those in the holdout set."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs_df, train_quality_model(spark, data_dir)).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


JOBS = (
    near_duplicate_groups,
    warc_round_trip,
    language_id,
    repeated_span_removal,
    sequence_packing,
    quality_ledger,
    rule_ablations,
    piece_round_trip,
    nearest_vectors,
    quality_scores,
)

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM placed QUALIFY place < n OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, NULL::VARCHAR AS fault
FROM payloads
"""

BASE_MEASUREMENTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""
