"""Bounded, deterministic samples of labelled texts for training classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, excerpt_chars: int
) -> pa.Table:
    """Return ``text`` and ``label`` for at most ``max_rows`` rows of ``labels (doc_id, label)``.

    Rows are selected and ordered by a hash of ``doc_id``, independent of partitioning. Long texts
    are cut to ``excerpt_chars`` characters at an offset derived from the same hash, so the sample
    never exceeds ``max_rows * excerpt_chars`` characters. Rows with a null id or label are dropped,
    null text is treated as empty, and rows are deduplicated by id and label.
    """
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        labels.select("doc_id", "label")
        .where("doc_id IS NOT NULL AND label IS NOT NULL")
        .distinct()
        .orderBy(id_hash, "doc_id", "label")
        .limit(max_rows)
    )
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    start = F.pmod(id_hash, max_offset + 1).cast("int") + 1
    excerpt = F.coalesce(F.substring("text", start, excerpt_chars), F.lit(""))
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(excerpt).alias("text"))
        .select("text", "label", id_hash.alias("lot"))
        .toArrow()
    )
    return sample.sort_by([("lot", "ascending"), ("label", "ascending")]).drop_columns(
        "lot"
    )
