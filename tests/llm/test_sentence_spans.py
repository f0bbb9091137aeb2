"""Tests that sentence span deduplication removes repeats and keeps the first occurrence."""

import random

import pytest
from pyspark.sql import functions as F

from bunchwatch.llm.sentence_spans import (
    SpanRule,
    count_words,
    remove_repeated_spans,
    split_sentences,
)
from tests.builders import make_df
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_fuzz_strings,
    generate_prose,
    words,
)


def remove_spans_brute_force(texts, rule):
    def is_span(window):
        n_words = sum(map(count_words, window))
        return n_words >= rule.enough_words or (
            len(window) >= rule.sentences and n_words >= rule.min_words
        )

    seen, cleaned = set(), []
    for text in texts:
        sentences = split_sentences(text or "")
        normalized, removed_indices = (
            tuple(" ".join(sentence.split()) for sentence in sentences),
            set(),
        )
        for start in range(len(normalized)):
            for end in range(start + 1, len(normalized) + 1):
                window = normalized[start:end]
                if is_span(window) and not (
                    is_span(window[1:]) and is_span(window[:-1])
                ):
                    removed_indices.update(range(start, end) if window in seen else ())
                    seen.add(window)
        deduped_text = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        cleaned.append(deduped_text.rstrip() if removed_indices else text)
    return cleaned


def run_span_removal(spark, texts, rule=SpanRule()):
    return [
        row[1]
        for row in to_sorted_rows(
            remove_repeated_spans(make_docs_df(spark, texts), rule)
        )
    ]


def test_sentences_split_on_punctuation_and_newlines_without_losing_text():
    text = ' He said "Stop!" See a.example, v1.2... Yes\nno?! 你好。再见'
    expected = [
        'He said "Stop!" ',
        "See a.example, v1.2... ",
        "Yes\n",
        "no?! ",
        "你好。",
        "再见",
    ]
    assert split_sentences(text) == expected
    assert all(
        "".join(split_sentences(text)) == text.lstrip()
        for text in generate_fuzz_strings(2000)
    )


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(3, 1, 10**6)])
def test_span_removal_matches_brute_force(spark, rule):
    rng = random.Random(4)
    sentence_pool = [
        " ".join(words(n, rng.choice([1, 2, 4, 7, 11, 26]))) + "." for n in range(12)
    ]
    texts = [
        "".join(
            sentence + rng.choice([" ", "\n", "  "])
            for sentence in rng.choices(sentence_pool, k=size)
        )
        for size in rng.choices(range(12), k=150)
    ]
    texts += EDGE_CASE_TEXTS + generate_fuzz_strings(40)
    texts += [" ".join(words("run-on", 200)[n : n + 45 + n]) for n in range(0, 60, 3)]
    texts += ["la " * 99]
    assert run_span_removal(spark, texts, rule) == remove_spans_brute_force(texts, rule)


def test_keeps_duplicate_passage_only_in_first_document(spark):
    passage = generate_prose("passage", 10)
    unique = [generate_prose(seed, 4) for seed in range(4)]
    texts = [
        f"{unique[0]} {passage}",
        f"{unique[1]}\n{passage} {unique[2]}",
        passage,
        unique[3],
    ]
    texts += ["Yes. No. Why? Thank you."] * 2
    assert run_span_removal(spark, texts) == [
        texts[0],
        f"{unique[1]}\n{unique[2]}",
        "",
        *texts[3:],
    ]


def test_only_run_on_text_is_split_into_clauses():
    assert len(split_sentences(" ".join(words("long", 50)))) == 1
    text = " \t".join(words("longer", 51)) + ". The end."
    clauses = split_sentences(text)
    assert (
        "".join(clauses) == text
        and max(len(clause.split()) for clause in clauses) <= 12
    )


def test_detects_unpunctuated_duplicate_passage_at_any_offset(spark):
    passage = [f"shared{i}" for i in range(51)]
    contexts = [
        (words(("before", n), n), words(("after", n), n % 17)) for n in range(80)
    ]
    texts = [" ".join([*prefix, *passage, *suffix]) for prefix, suffix in contexts]
    first, *rest = run_span_removal(spark, texts)
    assert first == texts[0]
    for text, (prefix, suffix) in zip(rest, contexts[1:], strict=True):
        assert [word for word in text.split() if word not in passage] == prefix + suffix
        assert not set(text.split()) & set(passage[11:-12])


def test_handles_high_frequency_passage_and_very_long_text(spark):
    passage = generate_prose("passage", 5)
    long_text = " ".join(f"Long text, part {n}." for n in range(50_000))
    texts = [
        passage,
        f"{long_text} {passage}",
        *(f"Own {n}. {passage}" for n in range(5000)),
    ]
    assert run_span_removal(spark, texts) == [
        passage,
        long_text,
        *(f"Own {n}." for n in range(5000)),
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_prose("any", 4)
    docs = make_df(
        spark, [(1, text), (1, text), (2, text), (None, f"{text} {text}")], DOCS_SCHEMA
    )
    docs = docs.withColumns({"spans": F.lit("mine"), "n_sentences": F.lit("old")})
    assert to_sorted_rows(remove_repeated_spans(docs)) == [
        (1, text, "mine", 4, 0, 0),
        (1, text, "mine", 4, 0, 0),
        (2, "", "mine", 4, 4, len(text)),
        (None, text, "mine", 8, 4, len(text) + 1),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input(spark, texts):
    assert run_span_removal(spark, texts) == texts
