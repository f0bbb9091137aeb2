"""Pack tokenised documents into fixed-length training sequences without unnecessary truncation.

The goal follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces are
partitioned round-robin into shards of bounded size, so every shard has the corpus's length
distribution, and each shard is packed by bin completion. This takes one shuffle regardless of skew.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunchwatch.llm.batches import SLICE_SIZE, release_memory, with_arrow_columns
from bunchwatch.llm.bin_completion import solve_bin_packing
from bunchwatch.llm.ragged import Ragged, sizes_to_offsets, concat_ranges
from bunchwatch.llm.tokens import text_encoder

_PIECE = "piece int, start long, length long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_tokens: int = 2048,
    end_id: int = 0,
    shard_pieces: int = 16384,
    steps_per_piece: int = 30,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of up to ``max_tokens``.

    Each document is encoded as its token ids followed by ``end_id``; a null or empty text yields
    only ``end_id``. Only documents longer than ``max_tokens`` are split, and every piece after the
    first is full-length. The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` in
    the document, ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset`` in the
    sequence. Every input row is packed, including duplicates and rows with a null id. Other input
    columns are ignored.

    Each shard holds up to roughly ``shard_pieces`` pieces, and sharding wastes less than one
    sequence per shard. The search takes at most ``steps_per_piece`` steps per piece and is never
    worse than best fit. The tokenizer is read on the driver and sent to the executors.
    """
    # Every token is at least one byte, so this bounds the piece count without tokenising twice.
    max_pieces = F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / max_tokens) + 1
    n_shards = math.ceil((docs.agg(F.sum(max_pieces)).first()[0] or 1) / shard_pieces)
    split_batch = partial(
        _split_into_pieces,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        max_tokens,
        end_id,
    )
    schema = f"pieces array<struct<{_PIECE}>>"
    return (
        with_arrow_columns(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text"), split_batch, schema
        )
        .select("doc_id", F.inline("pieces"))
        .repartition(n_shards)
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(
            partial(_pack_shard, max_tokens, steps_per_piece),
            f"doc_id long, {_PIECE}, sequence_id long, offset long",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, with ``doc_ids`` and ``lengths`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, x'', (whole, part) -> concat(whole, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _split_into_pieces(
    definition: str, max_tokens: int, end_id: int, texts: pa.Array
) -> list[pa.Array]:
    ids = text_encoder(definition).encode(texts)
    ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id)
    sizes = ids.sizes + 1
    n_pieces = -(-sizes // max_tokens)
    piece_indices = concat_ranges(0, n_pieces)
    first_lengths = np.repeat(sizes - (n_pieces - 1) * max_tokens, n_pieces)
    lengths = np.where(piece_indices == 0, first_lengths, max_tokens)
    columns = {
        "piece": piece_indices.astype(np.int32),
        "start": first_lengths + piece_indices * max_tokens - lengths,
        "length": lengths,
        "ids": Ragged(ids_with_eos, sizes_to_offsets(lengths))
        .to_binary()
        .cast(pa.binary()),
    }
    return [
        Ragged(
            pa.record_batch(columns).to_struct_array(), sizes_to_offsets(n_pieces)
        ).to_lists()
    ]


def _pack_shard(
    max_tokens: int, steps_per_piece: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if buffered := [batch for batch in batches if len(batch)]:
        # Small output batches limit the size of the copies made when returning data to Spark.
        batch_size = max(SLICE_SIZE // (4 * max_tokens), 1)
        buffered = _assign_sequences(
            pa.Table.from_batches(buffered), max_tokens, steps_per_piece
        ).to_batches(batch_size)
    yield from buffered
    buffered.clear()
    release_memory()


def _assign_sequences(
    shard: pa.Table, max_tokens: int, steps_per_piece: int
) -> pa.Table:
    lengths = shard["length"].to_numpy()
    counts = np.bincount(lengths, minlength=max_tokens + 1)
    bins = solve_bin_packing(counts, steps_per_piece * max(len(lengths), max_tokens))

    # Assign the n-th slot of each length to the n-th piece of that length. The sort keys define a
    # total order, so the assignment is deterministic across task retries.
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_sizes = list(map(len, bins))
    sort_keys = ("length", "doc_id", "piece", "ids")
    order = pc.sort_indices(shard, [(name, "ascending") for name in sort_keys])
    slot_indices = np.empty(len(lengths), np.int64)
    slot_indices[order.to_numpy()] = np.argsort(slot_lengths, kind="stable")
    slot_starts = sizes_to_offsets(slot_lengths)
    offsets = slot_starts[:-1] - np.repeat(
        slot_starts[sizes_to_offsets(bin_sizes)[:-1]], bin_sizes
    )
    sequence_ids = (shard["shard"][0].as_py() << 32) + np.repeat(
        np.arange(len(bins)), bin_sizes
    )
    return (
        shard.drop_columns("shard")
        .append_column("sequence_id", pa.array(sequence_ids[slot_indices]))
        .append_column("offset", pa.array(offsets[slot_indices]))
    )
