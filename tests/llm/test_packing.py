"""Test that sequence packing preserves all tokens and that bin completion is optimal."""

import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bunchwatch.llm import jobs
from bunchwatch.llm.bin_completion import best_fit_decreasing, solve_bin_packing
from bunchwatch.llm.packing import assemble_sequences, pack_documents
from bunchwatch.llm.tokens import TextEncoder, text_encoder, tokenizer_file
from tests.builders import make_df
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_fuzz_strings,
    generate_prose,
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file(jobs.BYTE_BPE)


def encode_texts(path, texts):
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def optimal_bin_count(lengths, capacity):
    @cache
    def search(index, remaining_capacities):
        if index == len(lengths):
            return len(remaining_capacities)
        return min(
            search(
                index + 1,
                tuple(
                    sorted(
                        (
                            *remaining_capacities[:n],
                            remaining - lengths[index],
                            *remaining_capacities[n + 1 :],
                        )
                    )
                ),
            )
            for n, remaining in enumerate((*remaining_capacities, capacity))
            if remaining >= lengths[index]
        )

    return search(0, ())


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(600):
        capacity = rng.randint(2, 41)
        max_length = rng.choice([capacity, capacity // 2 + 1])
        lengths = [
            rng.randint(capacity // 7 + 1, max_length)
            for _ in range(rng.randint(1, 11))
        ]
        counts = np.bincount(lengths, minlength=capacity + 1)
        bins = solve_bin_packing(counts, max_steps=10**6)
        assert (
            Counter(chain(*bins)) == Counter(lengths)
            and max(map(sum, bins)) <= capacity
        )
        assert len(bins) == optimal_bin_count(sorted(lengths, reverse=True), capacity)
        num_improved += len(bins) < len(best_fit_decreasing(counts))
    assert num_improved >= 5


@pytest.mark.parametrize("max_steps", [0, 50, 5000])
def test_packs_all_items_when_step_limit_is_reached(max_steps):
    lengths = random.Random(1).choices(range(300, 900), k=600) + [1] * 3000
    counts = np.bincount(lengths, minlength=2049)
    bins = solve_bin_packing(counts, max_steps)
    assert Counter(chain(*bins)) == Counter(lengths) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(counts))


@pytest.mark.parametrize("name", [jobs.BYTE_BPE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    texts = EDGE_CASE_TEXTS + generate_fuzz_strings(3000)
    path = tokenizer_file(name)
    encoder = text_encoder(path.read_text(encoding="utf-8"))
    for _ in range(2):
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == encode_texts(
            path, texts
        )


def test_encoding_uncached_words_has_bounded_peak_memory(vocabulary):
    # Generate random words that are too long to be cached.
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(10_000)
    ]
    texts = pa.array([" ".join(words)])
    encoder = TextEncoder(vocabulary.read_text(encoding="utf-8"), literal=False)
    tracemalloc.start()
    try:
        token_ids = encoder.encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert token_ids.to_lists().to_pylist() == encode_texts(
        vocabulary, texts.to_pylist()
    )
    assert peak_bytes < 10 * token_ids.values.nbytes


def test_pieces_reconstruct_documents_and_pack_contiguously(spark, vocabulary):
    texts = EDGE_CASE_TEXTS + [generate_prose(n, n % 9) for n in range(200)]
    texts += [" a" * n for n in (62, 63, 64, 127)]
    packed = pack_documents(
        make_docs_df(spark, texts), vocabulary, max_tokens=64, shard_pieces=400
    )
    documents = defaultdict(list)
    sequences = defaultdict(bytes)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert (
            row.start == len(documents[row.doc_id]) and row.length == len(row.ids) // 4
        )
        assert row.length == 64 or row.piece == 0
        documents[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert list(documents.values()) == [
        [*ids, 0] for ids in encode_texts(vocabulary, texts)
    ]

    for row in packed.orderBy("offset").collect():
        assert 4 * row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) == 4 * 64
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == sequences


def test_duplicate_rows_are_balanced_across_shards(spark, vocabulary):
    docs = make_df(spark, [(None, None)] * 3000, DOCS_SCHEMA).withColumn(
        "pieces", F.lit("mine")
    )
    packed = pack_documents(docs, vocabulary, shard_pieces=1000)
    sizes = [row[1] for row in packed.groupBy("sequence_id").count().collect()]
    assert sum(sizes) == 3000 and sizes == pytest.approx([1000] * 3, abs=10)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(make_docs_df(spark, []), vocabulary).collect() == []


def test_job_preserves_tokens_with_minimal_padding(spark, sample_dir, vocabulary):
    pieces = jobs.sequence_packing(spark, sample_dir).toPandas()
    docs = jobs.read_table(spark, sample_dir, "documents").toPandas()
    token_ids_by_doc = dict(
        zip(docs.doc_id, encode_texts(vocabulary, docs.text), strict=True)
    )
    for row in pieces.itertuples():
        piece = np.array([*token_ids_by_doc[row.doc_id], 0], "<u4")[
            row.start : row.start + row.length
        ]
        assert row.ids_crc32 == zlib.crc32(piece)
    assert pieces.length.sum() == sum(len(ids) + 1 for ids in token_ids_by_doc.values())
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 2048
