"""Deduplicate passages across a corpus by hashing spans of consecutive sentences.

Based on Raffel et al., "Exploring the Limits of Transfer Learning with a Unified Text-to-Text
Transformer" (2020). The global join uses only ids and 64-bit hashes. A hash collision wrongly
removes a span; with 10 ** 12 spans, the false positive rate is about one in 20 million.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.llm.batches import apply_arrow_udf, with_arrow_columns
from bunchwatch.llm.ragged import Ragged, mix64, sizes_to_offsets, hash_runs
from bunchwatch.session import materialize_as_table

# Matches a sentence and its trailing whitespace. A sentence ends at a newline, at a full-width
# terminator, or at terminators and optional closing quotes or brackets followed by whitespace.
_SENTENCE = re.compile(
    r"""(?=\S)(?:[^.!?…。！？\n]++|[.!?…]++(?!["'”’»)\]]*+(?:\s|$)))*+"""
    r"""(?:[.!?…。！？]++["'”’»」)\]]*+)?\s*+"""
)
_WORD = re.compile(r"\S+\s*")

# Maximum sentence and clause lengths, in words. Longer sentences are split into clauses.
_LONGEST_SENTENCE, _LONGEST_CLAUSE = 50, 12


@dataclass(frozen=True)
class SpanRule:
    """Size thresholds for grouping consecutive sentences into spans.

    A span normally has ``sentences`` sentences. It is extended until it has ``min_words`` words, so
    stock phrases and one-line footers do not match on their own, and it ends early once it reaches
    ``enough_words``. Each sentence starts one span and ends one, where the text is long enough.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.enough_words) < 1:
            raise ValueError("A span needs at least one sentence and one word")


class _Spans(NamedTuple):
    """A batch's sentences and its spans in text order. Sentence indices are global to the batch."""

    sentences: list[list[str]]
    first: np.ndarray
    length: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    new_in_text: np.ndarray


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove the sentences covered by any occurrence of a span other than the first.

    The first occurrence is the earliest one in the document with the smallest ``doc_id``. Sentences
    are compared after normalizing whitespace. ``text`` is overwritten, but is unchanged if nothing
    is removed; nulls are preserved. Adds ``n_sentences``, ``n_removed_sentences`` and
    ``n_removed_chars``, replacing any existing columns with those names.

    Rows that share an id count as one document and are not deduplicated against each other. A row
    with a null id is deduplicated only within its own text.
    """
    distinct_spans_col = apply_arrow_udf(
        partial(_distinct_spans, rule), "spans array<long>", "text"
    )
    spans = materialize_as_table(
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", distinct_spans_col.alias("found"))
        .select("doc_id", F.explode("found.spans").alias("span"))
    )
    # AQE skew join handling splits a hot key only when joining to a table, not to an aggregate.
    repeated_spans = materialize_as_table(
        spans.groupBy("span")
        .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("docs"))
        .where("docs > 1")
        .drop("docs")
    )
    spans_to_remove = (
        spans.join(repeated_spans, "span")
        .where("doc_id > first_doc")
        .groupBy("doc_id")
        .agg(F.collect_set("span").alias("spans"))
    )
    joined = docs.join(
        spans_to_remove, docs["doc_id"] == spans_to_remove["doc_id"], "left"
    )
    # Pack the spans into the text column to avoid name collisions with the caller's columns.
    packed = joined.withColumn("text", F.struct(docs["text"], spans_to_remove["spans"]))
    schema = (
        "text string, n_sentences long, n_removed_sentences long, n_removed_chars long"
    )
    return with_arrow_columns(
        packed.drop(spans_to_remove["doc_id"], spans_to_remove["spans"]),
        partial(_remove_spans, rule),
        schema,
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences that concatenate back to the input, minus leading whitespace.

    Runs of over 50 words without a sentence terminator, common in transcripts and lists, are split
    into clauses, each of which counts as a sentence.
    """
    sentences = []
    for sentence in _SENTENCE.findall(text):
        if (
            len(sentence) > 2 * _LONGEST_SENTENCE
            and len(sentence.split()) > _LONGEST_SENTENCE
        ):
            sentences += _split_clauses(sentence)
        else:
            sentences.append(sentence)
    return sentences


def count_words(sentence: str) -> int:
    """Count the words in a single-spaced sentence, assuming 12 bytes each for unspaced scripts."""
    return max(sentence.count(" ") + 1, len(sentence.encode()) // 12)


def _split_clauses(sentence: str) -> list[str]:
    """Split before the minimum-hash word in each sliding window of ``_LONGEST_CLAUSE`` words.

    This is winnowing (Schleimer et al., 2003). Boundaries depend only on nearby words, so a passage
    is split the same way wherever it appears, except in its first and last window.
    """
    words = _WORD.findall(sentence)
    min_offsets = sliding_window_view(
        _hash_strings(sentence.split()), _LONGEST_CLAUSE
    ).argmin(axis=1)
    boundaries = sorted(
        {0, len(words), *(min_offsets + np.arange(len(min_offsets))).tolist()}
    )
    return ["".join(words[start:end]) for start, end in pairwise(boundaries)]


def _hash_strings(strings: list[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, strings)), np.uint64
    )


def _find_spans(rule: SpanRule, texts: list[str | None]) -> _Spans:
    sentences = [split_sentences(text or "") for text in texts]
    normalized = [
        " ".join(sentence.split()) for sentence in chain.from_iterable(sentences)
    ]
    hashes = _hash_strings(normalized)
    word_offsets = sizes_to_offsets(np.fromiter(map(count_words, normalized), np.int64))
    sentence_to_text = np.repeat(np.arange(len(texts)), list(map(len, sentences)))

    def find_span_ends(offsets: np.ndarray) -> np.ndarray:
        def find_ends_by_words(n_words: int) -> np.ndarray:
            return np.searchsorted(offsets, offsets[:-1] + n_words)

        default_ends = np.maximum(
            np.arange(len(normalized)) + rule.sentences,
            find_ends_by_words(rule.min_words),
        )
        return np.minimum(default_ends, find_ends_by_words(rule.enough_words))

    # Spans ending at each sentence are the spans starting there in the reversed batch.
    n_sentences = len(normalized)
    sentence_idx = np.arange(len(normalized))
    starts = np.concatenate(
        [
            sentence_idx,
            n_sentences - find_span_ends(word_offsets[-1] - word_offsets[::-1]),
        ]
    )
    ends = np.concatenate([find_span_ends(word_offsets), n_sentences - sentence_idx])
    is_valid = (starts >= 0) & (ends <= n_sentences)
    is_valid[is_valid] = (
        sentence_to_text[starts[is_valid]] == sentence_to_text[ends[is_valid] - 1]
    )
    packed_bounds = np.sort(starts[is_valid] * (n_sentences + 1) + ends[is_valid])
    starts, ends = np.divmod(
        packed_bounds[np.diff(packed_bounds, prepend=-1) > 0], n_sentences + 1
    )

    text_idx = sentence_to_text[starts]
    span_hash = hash_runs(hashes, starts, ends - starts)
    new_in_text = np.zeros(len(starts), bool)
    new_in_text[
        np.unique(_per_text_span_key(span_hash, text_idx), return_index=True)[1]
    ] = True
    return _Spans(sentences, starts, ends - starts, text_idx, span_hash, new_in_text)


def _per_text_span_key(span_hash: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Combine the span hash and text index into a key for deduplicating within a text."""
    return span_hash.view(np.uint64) + mix64(text_idx.astype(np.uint64))


def _distinct_spans(rule: SpanRule, texts: pa.Array) -> list[pa.Array]:
    spans = _find_spans(rule, texts.to_pylist())
    counts = np.bincount(spans.text[spans.new_in_text], minlength=len(texts))
    return [
        Ragged(
            spans.hash[spans.new_in_text].view(np.int64), sizes_to_offsets(counts)
        ).to_lists()
    ]


def _remove_spans(rule: SpanRule, rows: pa.StructArray) -> tuple:
    texts = rows.field(0).to_pylist()
    spans_to_remove = Ragged.of_lists(rows.field(1))
    spans = _find_spans(rule, texts)
    cross_doc_keys = _per_text_span_key(
        spans_to_remove.values, np.repeat(np.arange(len(texts)), spans_to_remove.sizes)
    )
    is_duplicate = ~spans.new_in_text | np.isin(
        _per_text_span_key(spans.hash, spans.text), cross_doc_keys
    )

    offsets = sizes_to_offsets(np.array(list(map(len, spans.sentences))))
    n_started, n_ended = (
        np.bincount(bound[is_duplicate], minlength=offsets[-1] + 1).cumsum()[:-1]
        for bound in (spans.first, spans.first + spans.length)
    )
    keep_mask = Ragged(n_started == n_ended, offsets)
    cleaned = [
        (
            text
            if keep_mask.values[start:end].all()
            else _joined(sentences, keep_mask.values[start:end])
        )
        for text, sentences, (start, end) in zip(
            texts, spans.sentences, pairwise(offsets), strict=True
        )
    ]
    n_removed_chars = [
        len(old or "") - len(new or "") for old, new in zip(texts, cleaned, strict=True)
    ]
    return cleaned, keep_mask.sizes, keep_mask.sizes - keep_mask.sums(), n_removed_chars


def _joined(sentences: list[str], keep_mask: np.ndarray) -> str:
    return "".join(compress(sentences, keep_mask)).rstrip()
