"""Tests for quality metrics, filtering policies and rule ablations."""

import random
import re
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from bunchwatch.llm import jobs
from bunchwatch.llm import quality_rules as rules
from tests.builders import make_df
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_fuzz_strings,
    generate_low_quality_text,
    generate_prose,
    words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text):
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "A\r\n", " \n"], k=n))
        for n in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_strings(200),
        "a a a",
        "a a a a",
        "ab c d a bc d",
    ]
    texts += [
        " ".join(str(rng.randrange(90)) for _ in range(200_000)),
        "same\n" * 50_000,
    ]
    metrics_df = rules.compute_quality_metrics(make_docs_df(spark, texts))
    assert to_sorted_rows(metrics_df.select(BASE_COLUMNS)) == [
        (n, *compute_expected_metrics(t or "")) for n, t in enumerate(texts)
    ]


def test_each_rule_sets_its_own_bit(spark):
    lines = [generate_prose(n, 1) for n in range(12)]
    cases = {
        "few_words": " ".join(words(0, 49)),
        "repeated_words": generate_low_quality_text(2),
        "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
        "long_words": " ".join(word * 4 for word in words(0, 60)),
        "symbols": generate_low_quality_text(0),
        "repeated_lines": "\nMenu\n".join(lines),
        "capitals": generate_low_quality_text(1),
        "letterless_words": " ".join(
            f"{word} {n:04}" for n, word in enumerate(words(0, 60))
        ),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}.." for line in lines),
    }
    metrics_df = rules.compute_quality_metrics(
        make_docs_df(spark, [*cases.values(), " ".join(words(0, 50))])
    )
    assert [
        row[1] for row in to_sorted_rows(metrics_df.select("doc_id", "failures"))
    ] == [
        *(rules.rules_to_bitmask([rule]) for rule in rules.RULES),
        0,
    ]


def test_policies_and_ablations_require_only_failure_bitmask(spark):
    rng = random.Random(0)
    failed_rules = [
        {rule for rule in rules.RULES if rng.random() < 0.15} for _ in range(400)
    ]
    failures_df = make_df(
        spark, [(rules.rules_to_bitmask(row),) for row in failed_rules], "failures long"
    )

    def count_kept(policy):
        return sum(
            not row & set(policy.fatal)
            and len(row & set(policy.minor)) <= policy.tolerated
            for row in failed_rules
        )

    def make_policy_without(rule):
        overrides = {
            name: set(getattr(rules.DEFAULT_POLICY, name)) - {rule}
            for name in ("fatal", "minor")
        }
        return replace(rules.DEFAULT_POLICY, **overrides)

    for policy in (rules.BASE, rules.STRICT, rules.DEFAULT_POLICY):
        assert rules.apply_policy(failures_df, policy).where(
            "kept"
        ).count() == count_kept(policy)
    assert {row.rule: row[1:] for row in rules.ablate_rules(failures_df).collect()} == {
        rule: (
            sum(rule in row for row in failed_rules),
            failed_rules.count({rule}),
            count_kept(rules.DEFAULT_POLICY),
            count_kept(make_policy_without(rule)),
        )
        for rule in rules.RULES
    }


def test_handles_nulls_column_name_collisions_and_empty_input(spark):
    docs = make_df(spark, [(None, None)] * 2, DOCS_SCHEMA).withColumn("words", F.lit(1))
    assert (
        to_sorted_rows(
            rules.compute_quality_metrics(docs).select("n_words", "failures")
        )
        == [(0, 1)] * 2
    )
    assert (
        rules.ablate_rules(
            rules.compute_quality_metrics(make_docs_df(spark, []))
        ).collect()
        == []
    )


def test_metrics_plan_has_no_python_udfs_shuffles_or_redundant_splits(
    spark, sample_dir, capsys
):
    rules.compute_quality_metrics(
        jobs.read_table(spark, sample_dir, "documents")
    ).explain()
    plan = capsys.readouterr().out
    assert re.findall("Python|Pandas|Arrow|Exchange", plan) == []
    assert plan.count("split(") == 2


def test_job_matches_reference_sql_and_separates_low_quality_text_from_prose(
    spark, sample_dir
):
    result_df = jobs.quality_ledger(spark, sample_dir)
    assert_matches_sql(
        result_df.select(*BASE_COLUMNS, "base_failed"),
        jobs.BASE_MEASUREMENTS_SQL,
        sample_dir,
    )
    rows = result_df.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert not rows.kept[rows.base_failed | (rows.quality == 0)].any()
    assert rows.kept[~rows.base_failed & (rows.quality == 1)].mean() >= 0.98
