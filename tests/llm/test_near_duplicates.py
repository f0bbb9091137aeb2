"""Test near-duplicate detection against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bunchwatch.llm import jobs, minhash, near_duplicates
from bunchwatch.llm.minhash import CirculantMinHash
from bunchwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.builders import make_df
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_fuzz_strings,
    words,
)


def shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, 1))
        if tokens
    }


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = (group_ids[a], group_ids[b])
            group_ids = [
                min(merged) if group_id in merged else group_id
                for group_id in group_ids
            ]
    return [
        (i, len(shingle_sets[i]), group_ids[i], group_ids[i] == i)
        for i in range(len(texts))
    ]


def apply_random_edits(base_words, num_edits, rng):
    edited_words = list(base_words)
    for position in rng.sample(range(len(base_words)), num_edits):
        edited_words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(edited_words)


@pytest.mark.parametrize(
    ("size", "stripe_docs", "crowded"), [(2, 3, 99), (2, 2, 3), (5, 128, 16)]
)
def test_groups_match_brute_force(spark, monkeypatch, size, stripe_docs, crowded):
    monkeypatch.setattr(near_duplicates, "_CROWDED_STRIPES", crowded)
    rng = random.Random(size)
    base_words = words("family", 100)
    chain_words = words("chain", 400)
    shared_prefix = words("passage", 70)
    texts = [apply_random_edits(base_words, rng.randrange(9), rng) for _ in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [" ".join(shared_prefix + words(i // 2, 22) + [str(i)]) for i in range(20)]
    texts += [" ".join(shared_prefix + words(i, 25)) for i in range(20, 80)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "A\n\tb ",
        *generate_fuzz_strings(30),
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(
        make_docs_df(spark, texts), CirculantMinHash(size), stripe_docs
    )
    assert to_sorted_rows(result) == brute_force_near_duplicates(texts, size)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_doc = [f"w{i}" for i in range(200_000)]
    changed_suffix_doc = long_doc[:150_000] + [f"v{i}" for i in range(50_000)]
    texts = ["a b c d e f", "a b c d e", "p q r s t", "p q r s"]
    texts += map(" ".join, [long_doc, long_doc[1000:], changed_suffix_doc])
    result = find_near_duplicates(make_docs_df(spark, texts), CirculantMinHash(2))
    assert [row[2] for row in to_sorted_rows(result)] == [0, 0, 2, 3, 4, 4, 6]


def test_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = jobs.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result, jobs.NEAR_DUPLICATE_GROUPS_SQL, data_dir)


def test_signatures_use_circular_shifts_of_one_permutation():
    hasher = CirculantMinHash(1)
    texts = [" ".join(map(str, range(start, start + 900))) for start in (0, 100)]
    shingle_sets = hasher.shingle_sets(pa.array(texts))
    signature_a, signature_b = hasher.signatures(shingle_sets)
    sigma, shifts = minhash._permutations(hasher.seed, len(signature_a))
    positions = sigma[next(shingle_sets.rows()) >> np.uint64(44)]
    assert [signature_a[k] for k in (0, 1, 77)] == [
        np.roll(shifts[:, 0], -k)[positions].min() for k in (0, 1, 77)
    ]
    assert (signature_a == signature_b).mean() == pytest.approx(0.8, abs=0.08)


def test_verification_cost_is_linear_for_skewed_groups(spark, monkeypatch):
    # Two near-duplicate clusters whose mutual similarity is just below the threshold,
    # plus exact duplicates and documents that share a template.
    rng = random.Random(0)
    base_words = [f"w{n}" for n in range(115)]
    shared_prefix = words("shared", 70)
    texts = [
        apply_random_edits(cluster_words, 1, rng)
        for cluster_words in (base_words[:100], base_words[15:])
        for _ in range(2000)
    ]
    texts += ["the very same text"] * 2000
    texts += [
        " ".join(shared_prefix + [f"{i}.{n}" for n in range(10)]) for i in range(2000)
    ]
    row_counts = []
    original_crosswise = near_duplicates._crosswise

    def spy_crosswise(*args):
        row_counts.append((tiles := original_crosswise(*args)).count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_crosswise", spy_crosswise)
    result = find_near_duplicates(
        make_docs_df(spark, texts), CirculantMinHash(2), stripe_docs=32
    )
    expected_groups = [doc_id - doc_id % 2000 for doc_id in range(6000)]
    assert [row[2] for row in to_sorted_rows(result)] == [
        *expected_groups,
        *range(6000, 8000),
    ]
    assert sum(row_counts) < 5 * len(texts)


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, "x y"),
        (3, "x y"),
    ]
    docs = make_df(spark, rows, DOCS_SCHEMA).withColumns(
        {"kept": F.lit("mine"), "pivot": F.lit(7)}
    )
    assert to_sorted_rows(drop_near_duplicates(docs)) == [
        (1, "a b c", "mine", 7),
        (None, "a b c", "mine", 7),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).collect() == []
