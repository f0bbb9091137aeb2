"""Heuristic quality rules, stored as per-document metrics and a failure bitmask.

Texts are scanned once to compute the metrics. A policy is a mask over the failure bits, so applying
a new policy or running a rule ablation reads only eight bytes per document. Only built-in Spark
expressions are used. Most rules follow Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.operators.columns import with_columns_no_pushdown

# Failure condition for each rule. Append only: a rule's index is its bit in persisted bitmasks.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "capitals": "100 * n_capitals > 30 * word_chars",
    "letterless_words": "100 * n_letterless_words > 20 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Policy:
    """Rejects documents failing any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: str = "failures") -> str:
        """Return a SQL predicate that is true if the ``failures`` bitmask passes this policy."""
        return (
            f"({failures}) & {rules_to_bitmask(self.fatal)} = 0"
            f" AND bit_count(({failures}) & {rules_to_bitmask(self.minor)}) <= {self.tolerated}"
        )


BASE = Policy("1", fatal=("few_words", "repeated_words"))
STRICT = Policy("2", fatal=tuple(RULES))
DEFAULT_POLICY = Policy(
    "3",
    fatal=(*BASE.fatal, "symbols", "capitals", "letterless_words"),
    minor=(
        "repeated_lines",
        "short_words",
        "long_words",
        "bullet_lines",
        "ellipsis_lines",
    ),
    tolerated=1,
)


def rules_to_bitmask(rules: Sequence[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, full-text quality metrics and the ``failures`` bitmask for each row.

    Words are split on ASCII whitespace, and blank lines are not counted. Null text is treated as
    empty, which fails only ``few_words``. Rows are processed independently, in ``O(n log n)`` for
    ``n`` words and without a shuffle. Other columns are ignored.
    """
    steps = [
        {
            "words": f"array_remove(split(text, r'[{_SPACE}]'), '')",
            "lines": f"filter(split(text, '\\n'), line -> line RLIKE r'[^{_SPACE}]')",
        },
        # Sorting longs is fast, so pack each trigram's hash (high bits) and index (low bits).
        {
            "hashed": """sort_array(transform(slice(words, 3, size(words)),
                (word, i) -> shiftleft(xxhash64(words[i], words[i + 1], word), 32) | i))"""
        },
        # Only trigrams that share a hash with a neighbour need an exact string comparison.
        {
            "suspects": f"""sort_array(transform(
                transform({_adjacent_duplicates_sql("hashed", "shiftright({}, 32)")}, h -> int(h & {2**32 - 1})),
                i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS window, i)))"""
        },
        {
            "repeats": f"sort_array(transform({_adjacent_duplicates_sql('suspects', '{}.window')}, s -> s.i))",
        },
    ]
    df = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    for step in steps:
        df = with_columns_no_pushdown(
            df, {name: F.expr(expr) for name, expr in step.items()}
        )

    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": """aggregate(
            transform(repeats, (place, k) -> least(place - get(repeats, k - 1), 3)),
            0, (total, new) -> total + new)""",
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_letterless_words": r"size(filter(words, word -> word NOT RLIKE r'\p{L}'))",
        "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
        "n_ellipsis_lines": """size(filter(lines,
            line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))""",
    }
    metrics_df = with_columns_no_pushdown(
        df, {name: F.expr(expr).cast("long") for name, expr in metric_exprs.items()}
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {rules_to_bitmask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    return metrics_df.selectExpr("doc_id", *metric_exprs, f"{bitmask_sql} AS failures")


def apply_policy(metrics_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return metrics_df.withColumns(
        {"kept": F.expr(policy.keeps()), "policy_version": F.lit(policy.version)}
    )


def ablate_rules(metrics_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count, per ``rule``, the documents that fail it (``failed``), fail only it (``failed_alone``),
    and pass the policy with it (``kept``) and without it (``kept_without``).

    Documents are pre-aggregated by failure bitmask. Empty input returns no rows.
    """
    rule_bits_sql = ", ".join(
        f"'{rule}', {rules_to_bitmask([rule])}L" for rule in RULES
    )
    conditions = {
        "failed": "failures & bit != 0",
        "failed_alone": "failures = bit",
        "kept": policy.keeps(),
        "kept_without": policy.keeps("failures & ~bit"),
    }
    return (
        metrics_df.groupBy("failures")
        .count()
        .selectExpr("*", f"explode(map({rule_bits_sql})) AS (rule, bit)")
        .groupBy("rule")
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def _adjacent_duplicates_sql(array: str, key_template: str) -> str:
    """Return SQL that filters a sorted array to elements sharing a key with a neighbour.

    ``key_template`` is a format string that builds the key expression from an element.
    """
    current_key, prev_key, next_key = map(
        key_template.format, ("e", f"get({array}, k - 1)", f"get({array}, k + 1)")
    )
    return f"filter({array}, (e, k) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
