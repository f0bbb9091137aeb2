"""Near-duplicate detection using MinHash LSH, exact verification and connected components.

Candidate pairs are never materialised. The document with the lowest id in an LSH bucket is its
*pivot*, and all buckets with the same pivot form a *candidate group*. Full shingle sets are
shuffled to bounded subsets of a group (*tiles*), each emitting at most one edge per document:

1. Documents with identical sets are linked by fingerprint and deduplicated to one representative.
2. Each candidate group is hash-partitioned into *stripes*, each verified together with the pivot.
   This resolves small groups and connects a large cluster of near-duplicates in linear time.
3. If a multi-stripe group still has several components, documents outside its largest component
   are compared with all others, one pair of stripes at a time. In large groups, a bound on shingle
   overlap first prunes comparisons that cannot reach the threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.llm.batches import with_arrow_columns
from bunchwatch.llm.minhash import CirculantMinHash, cluster_similar_sets
from bunchwatch.llm.ragged import Ragged
from bunchwatch.operators.graph import connected_components
from bunchwatch.operators.joins import broadcast_if_small
from bunchwatch.session import materialize_as_table as store

# Target number of documents per stripe. Stripes of long documents hold fewer.
STRIPE_DOCS = 128
_SHINGLES_PER_DOC = 4096

# With at least this many stripes, counting a group's shingles is cheaper than replicating its sets.
_CROWDED_STRIPES = 16


def find_near_duplicates(
    docs: DataFrame,
    minhash: CirculantMinHash = CirculantMinHash(),
    stripe_docs: int = STRIPE_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the lowest id in a connected component of similar documents, and ``kept``
    flags the document with that id. Null texts and texts without words never match. Rows that
    share an id count as one document, which can match on any of its texts. Rows with a null id
    never match and are kept. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select("doc_id", "text")
    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    sketches = store(
        with_arrow_columns(docs, partial(_compute_sketches, minhash), schema).drop(
            "text"
        )
    )
    representatives, exact_edges = _collapse_exact_duplicates(
        sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    )
    members = _build_candidate_groups(representatives)
    sets = _shingle_sets(docs, members, minhash)

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        groups = tiles.join(sets, "doc_id").groupBy("pivot", "tile")
        edges = groups.applyInArrow(
            lambda tile: _find_similarity_edges(tile, minhash.percent), "a long, b long"
        )
        return store(edges)

    stripe_counts = store(
        members.groupBy("pivot").agg(_stripes(stripe_docs).alias("stripes"))
    )
    components = connected_components(
        exact_edges.union(verify_tiles(_replicate_pivot(members, stripe_counts)))
    )
    unresolved = _find_unresolved_members(
        members, stripe_counts.where("stripes > 1"), components
    )
    if not unresolved.isEmpty():
        tiles = _crosswise(
            _prune_candidates(unresolved, sets, minhash.percent), stripe_docs
        )
        components = connected_components(
            components.toDF("a", "b").union(verify_tiles(tiles))
        )

    component = F.coalesce("component", "doc_id")
    return sketches.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicates`, with all their columns."""
    duplicate_ids = store(
        find_near_duplicates(docs, minhash).where("NOT kept").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )


def _compute_sketches(minhash: CirculantMinHash, texts: pa.Array) -> tuple:
    sets = minhash.shingle_sets(texts)
    keys = minhash.buckets(minhash.signatures(sets))
    buckets = Ragged(keys.ravel(), np.arange(len(keys) + 1) * minhash.bands)
    return (
        sets.sizes,
        [xxhash.xxh3_128_digest(row) for row in sets.rows()],
        buckets.to_lists(),
    )


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and edges from duplicates to their lowest id."""
    representatives = store(
        sketches.groupBy("fingerprint", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
    )
    duplicated = representatives.where("copies > 1").selectExpr(
        "fingerprint", "doc_id AS b"
    )
    return representatives, sketches.join(duplicated, "fingerprint").selectExpr(
        "doc_id AS a", "b"
    )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return one row per document and ``pivot`` that share a bucket, including the pivot itself."""
    doc_buckets = representatives.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    # AQE splits a skewed bucket only if it is joined to a table, not to an aggregate.
    pivots = store(
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    return store(doc_buckets.join(pivots, "bucket").drop("bucket").distinct())


def _shingle_sets(
    docs: DataFrame, members: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Compute full shingle sets, only for documents in a candidate group."""

    def shingle_batch(texts: pa.Array) -> list[pa.Array]:
        sets = minhash.shingle_sets(texts)
        return [Ragged(sets.values.view(np.int64), sets.offsets).to_lists()]

    candidate_ids = broadcast_if_small(store(members.select("doc_id").distinct()))
    texts = docs.join(candidate_ids, "doc_id", "semi").distinct()
    return store(
        with_arrow_columns(texts, shingle_batch, "shingles array<long>").drop("text")
    )


def _find_similarity_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy().astype(np.int64)
    roots = ids[cluster_similar_sets(Ragged.of_lists(tile["shingles"]), threshold_pct)]
    return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})


def _stripes(stripe_docs: int, condition: Column | None = None) -> Column:
    """Return an aggregate for the number of stripes needed by members matching ``condition``."""
    weight = F.greatest(F.col("n_shingles") / _SHINGLES_PER_DOC, F.lit(1))
    weight = weight if condition is None else F.when(condition, weight).otherwise(0)
    return F.ceil(F.sum(weight) / stripe_docs)


def _replicate_pivot(members: DataFrame, stripe_counts: DataFrame) -> DataFrame:
    """Hash-partition members into one tile per stripe, replicating the pivot to every tile."""
    stripe_expr = "array(pmod(xxhash64(doc_id), stripes))"
    tile_expr = (
        f"explode(if(doc_id = pivot, sequence(0, stripes - 1), {stripe_expr})) AS tile"
    )
    return members.join(stripe_counts, "pivot").selectExpr("pivot", "doc_id", tile_expr)


def _find_unresolved_members(
    members: DataFrame, multi_stripe_groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of multi-stripe groups that still have several components.

    ``settled`` flags the members of each group's largest component.
    """
    labelled = store(
        members.join(multi_stripe_groups, "pivot")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .where("doc_id != pivot")
    )
    largest_components = store(
        labelled.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.count("*").alias("components"),
        )
        .where("components > 1")
    )
    in_largest = F.expr("component = largest AS settled")
    return store(
        labelled.join(largest_components, "pivot").select(*labelled.columns, in_largest)
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Prune large candidate groups using an exact overlap bound, without pairwise comparisons.

    Documents that share a passage or a template can skew a bucket without being similar. A
    document's overlap with another component is bounded by the fraction of its shingles found in
    any other component. Below the threshold t, it cannot match and is dropped. Below 2t / (1 + t)
    it is flagged ``apart``, and two such documents cannot match each other. If they outnumber the
    largest component, they are marked ``settled`` in its place.
    """
    large_groups = members.where(F.col("stripes") >= _CROWDED_STRIPES)
    member_keys = ["pivot", "doc_id"]
    if large_groups.isEmpty():
        return members
    member_shingles = large_groups.join(sets, "doc_id").selectExpr(
        *member_keys,
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = store(
        member_shingles.groupBy("pivot", "shingle")
        .agg((F.min("component") < F.max("component")).alias("in_several"))
        .where("in_several")
    )
    candidates = (
        member_shingles.join(shared_shingles, ["pivot", "shingle"], "semi")
        .groupBy(*member_keys, "size")
        .count()
        .where(f"100 * count >= {threshold_pct} * size")
        .groupBy(*member_keys)
        .agg(
            F.expr(
                f"every({100 + threshold_pct} * count < {2 * threshold_pct} * size) AS apart"
            )
        )
    )
    remaining = store(large_groups.join(candidates, member_keys))
    group_flags = store(
        remaining.groupBy("pivot").agg(
            F.expr("count_if(apart) > count_if(settled) AS most")
        )
    )
    relabelled = remaining.join(group_flags, "pivot").withColumn(
        "settled", F.expr("if(most, apart, settled)")
    )
    small_groups = members.where(F.col("stripes") < _CROWDED_STRIPES)
    return store(small_groups.union(relabelled.select(members.columns)))


def _crosswise(members: DataFrame, stripe_docs: int) -> DataFrame:
    """Build a tile for each pair of stripes in which at least one is not ``settled``.

    Unsettled (``open``) stripes are numbered first. There is always a settled stripe, possibly
    empty, so that a group with a single open stripe still gets a tile.
    """
    stripe_counts = store(
        members.groupBy("pivot")
        .agg(
            _stripes(stripe_docs, ~F.col("settled")).alias("open"),
            F.greatest(_stripes(stripe_docs, F.col("settled")), F.lit(1)).alias(
                "closed"
            ),
        )
        .where("open > 0")
    )
    return (
        members.join(stripe_counts, "pivot")
        .selectExpr(
            "pivot",
            "doc_id",
            "if(settled, open, 0) + pmod(xxhash64(doc_id), if(settled, closed, open)) AS own",
            "explode(sequence(0, open + if(settled, 0, closed) - 1)) AS other",
        )
        .where("own != other")
        .selectExpr(
            "pivot",
            "doc_id",
            "shiftleft(least(own, other), 32) + greatest(own, other) AS tile",
        )
    )
