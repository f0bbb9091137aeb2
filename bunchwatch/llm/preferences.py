"""Convert chosen/rejected conversation pairs into examples for preference training."""

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunchwatch.llm.batches import apply_arrow_udf
from bunchwatch.llm.ragged import Ragged, concat_ranges
from bunchwatch.llm.tokens import ID_TYPE, text_encoder

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: each turn is ``start``, its role, a newline, its text, ``end`` and a newline.

    The two special tokens take the first ids after the tokenizer's vocabulary. No text encodes to
    those ids, so a message cannot inject a turn. Only ``trained_role`` turns count toward the loss.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def gather_conversations(turns: DataFrame, part_turns: int = 1024) -> DataFrame:
    """Aggregate ``turns (conv_id, turn, role, text)`` into rows of ``conv_id, part, messages``.

    A new ``part`` starts every ``part_turns`` turn numbers to bound the row size. Rows are
    deduplicated, and distinct messages with the same turn number are ordered by role and text.
    A message with a null ``conv_id`` or ``turn`` gets its own row, with a null ``part``.
    """
    has_keys = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return (
        turns.select("conv_id", "turn", "role", "text")
        .groupBy(
            "conv_id",
            F.when(has_keys, F.floor(F.col("turn") / part_turns)).alias("part"),
            F.when(~has_keys, F.struct("turn", "role", F.sha2("text", 256))).alias(
                "stray"
            ),
        )
        .agg(
            F.transform(sorted_turns, lambda message: message.dropFields("turn")).alias(
                "messages"
            )
        )
        .drop("stray")
    )


def format_preferences(
    pairs: DataFrame,
    tokenizer_path: str | Path,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Split each pair at the first turn in which ``chosen`` and ``rejected`` differ.

    Both are arrays of ``(role, text)``. The ``n_shared_turns`` before the split are rendered once,
    as ``prompt``, and the two columns are replaced by their completions. Each of the three is a
    struct of ``text``, ``ids`` and ``mask``. The loss mask is 1 on the text and end token of a
    completion's ``trained_role`` turns, and 0 elsewhere, including the entire prompt.

    ``status`` is ``identical`` if the two sides are equal, ``one_sided`` if a completion has no
    trainable tokens, and ``ok`` otherwise; no rows are dropped. Null conversations and texts are
    treated as empty, and null roles default to the template's ``unknown_role``. Other columns pass
    through unless an output column overwrites them. No shuffle is required.
    """
    pairs = pairs.withColumns(
        {side: _normalise_messages(F.col(side), template) for side in _SIDES}
    )
    turns_match = F.zip_with(
        *_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    first_mismatch = F.array_position(F.array_append(turns_match, False), False).cast(
        "int"
    )
    n_shared_turns = F.col("n_shared_turns")
    turns = {
        "prompt": F.slice("chosen", 1, n_shared_turns),
        **{side: F.slice(side, n_shared_turns + 1, F.size(side)) for side in _SIDES},
    }
    render = partial(
        _render, Path(tokenizer_path).read_text(encoding="utf-8"), template
    )
    schema = "text string, ids array<int>, mask array<tinyint>"
    rendered = {
        name: apply_arrow_udf(partial(render, name in _SIDES), schema, column)
        for name, column in turns.items()
    }
    status_expr = """CASE WHEN chosen.text = '' AND rejected.text = '' THEN 'identical'
        WHEN array_contains(chosen.mask, 1Y) AND array_contains(rejected.mask, 1Y) THEN 'ok'
        ELSE 'one_sided' END"""
    return (
        pairs.withColumn("n_shared_turns", first_mismatch - 1)
        .withColumns(rendered)
        .withColumn("status", F.expr(status_expr))
    )


def _normalise_messages(messages: Column, template: ChatTemplate) -> Column:
    def fill_nulls(message: Column) -> Column:
        return F.struct(
            F.coalesce(message["role"], F.lit(template.unknown_role)).alias("role"),
            F.coalesce(message["text"], F.lit("")).alias("text"),
        )

    return F.coalesce(F.transform(messages, fill_nulls), F.array())


def _render(
    definition: str, template: ChatTemplate, trained: bool, conversations: pa.Array
) -> tuple:
    encoder = text_encoder(definition, literal=True)
    roles, texts = (
        field.cast(pa.string()) for field in conversations.flatten().flatten()
    )
    conv_offsets = conversations.offsets.to_numpy() - conversations.offsets[0].as_py()
    headers = pc.binary_join_element_wise(roles, "\n", "")
    turn_bytes = Ragged.of_bytes(
        pc.binary_join_element_wise(
            template.start, headers, texts, f"{template.end}\n", ""
        )
    )

    def ids_to_scalar(*ids: int) -> pa.Scalar:
        return pa.scalar(np.array(ids, ID_TYPE).tobytes(), pa.large_binary())

    header_ids = encoder.encode(headers)
    text_ids = encoder.encode(texts)
    prefix = ids_to_scalar(encoder.vocabulary_size)
    suffix = ids_to_scalar(
        encoder.vocabulary_size + 1, *encoder.encode(pa.array(["\n"])).values
    )
    parts = (prefix, header_ids.to_binary(), text_ids.to_binary(), suffix)
    id_bytes, offsets = Ragged.of_bytes(
        pc.binary_join_element_wise(*parts, ids_to_scalar())
    )
    ids = id_bytes.view(np.int32)
    turn_starts = offsets // ID_TYPE.itemsize

    is_trainable = (
        pc.equal(roles, template.trained_role).to_numpy(zero_copy_only=False) & trained
    )
    text_starts = turn_starts[:-1] + 1 + header_ids.sizes
    loss_mask = np.zeros(len(ids), np.int8)
    loss_mask[
        concat_ranges(text_starts[is_trainable], text_ids.sizes[is_trainable] + 1)
    ] = 1
    return (
        Ragged(turn_bytes.values, turn_bytes.offsets[conv_offsets]).to_binary(),
        Ragged(ids, turn_starts[conv_offsets]).to_lists(),
        Ragged(loss_mask, turn_starts[conv_offsets]).to_lists(),
    )
