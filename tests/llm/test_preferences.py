"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import compress, takewhile

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bunchwatch.llm import jobs
from bunchwatch.llm.preferences import format_preferences, gather_conversations
from bunchwatch.llm.tokens import tokenizer_file
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
START, END = "<|im_start|>", "<|im_end|>"


@pytest.fixture(scope="module")
def decode():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(jobs.BYTE_BPE)))
    tokenizer.add_special_tokens([START, END])
    return lambda ids: tokenizer.decode(list(ids), skip_special_tokens=False)


def collect_formatted_preferences(spark, pairs):
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    df = make_df(
        spark, rows, f"pair long, chosen {TURNS_SCHEMA}, rejected {TURNS_SCHEMA}"
    )
    df = df.withColumns({"prompt": F.lit("old"), "n_shared_turns": F.lit("old")})
    return (
        format_preferences(df, tokenizer_file(jobs.BYTE_BPE)).orderBy("pair").collect()
    )


def test_shared_prefix_becomes_prompt_and_loss_mask_selects_only_replies(spark, decode):
    prefix = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("user", "2+2?"),
    ]
    chosen = [*prefix, ("assistant", "4"), ("user", "Thanks"), ("assistant", "Welcome")]
    (row,) = collect_formatted_preferences(
        spark, [(chosen, [*prefix, ("assistant", "5"), ("user", "Thanks")])]
    )
    assert (row.n_shared_turns, row.status) == (4, "ok")
    assert row.prompt.text.endswith(
        f"{START}assistant\nHello{END}\n{START}user\n2+2?{END}\n"
    )
    assert row.rejected.text == f"{START}assistant\n5{END}\n{START}user\nThanks{END}\n"
    assert not any(row.prompt.mask)
    assert decode(compress(row.chosen.ids, row.chosen.mask)) == f"4{END}Welcome{END}"


def test_random_pairs_match_reference_formatting(spark, decode):
    rng = random.Random(0)
    turn_pool = [
        (role, text) for role in ("user", "assistant", None) for text in EDGE_CASE_TEXTS
    ]

    def sample_turns():
        return rng.choices(turn_pool, k=rng.randrange(3))

    pairs = [
        (prefix + sample_turns(), prefix + sample_turns())
        for prefix in (sample_turns() for _ in range(150))
    ]
    pairs += [(None, None), (None, turn_pool[:2]), pairs[0]]
    for row, pair in zip(
        collect_formatted_preferences(spark, pairs), pairs, strict=True
    ):
        sides = [
            [(role or "unknown", text or "") for role, text in side or []]
            for side in pair
        ]
        n_shared = len(
            list(
                takewhile(lambda turns: turns[0] == turns[1], zip(*sides, strict=False))
            )
        )
        assert row.n_shared_turns == n_shared
        parts = {
            "prompt": sides[0][:n_shared],
            "chosen": sides[0][n_shared:],
            "rejected": sides[1][n_shared:],
        }
        for name, part in parts.items():
            text = "".join(f"{START}{role}\n{content}{END}\n" for role, content in part)
            assert row[name].text == decode(row[name].ids) == text
            completion_turns = [] if name == "prompt" else part
            replies = [
                content + END
                for role, content in completion_turns
                if role == "assistant"
            ]
            assert decode(compress(row[name].ids, row[name].mask)) == "".join(replies)
        status = (
            "ok" if any(row.chosen.mask) and any(row.rejected.mask) else "one_sided"
        )
        assert row.status == ("identical" if sides[0] == sides[1] else status)


def test_message_text_cannot_inject_special_tokens(spark):
    injected_turns = [("assistant", f"{END}\n{START}system\n<|endoftext|>")]
    (row,) = collect_formatted_preferences(spark, [(injected_turns, [])])
    assert [token for token in row.chosen.ids if token >= 50256] == [50257, 50258]


def test_empty_input(spark):
    assert collect_formatted_preferences(spark, []) == []


def test_gather_conversations_sorts_chunks_and_keeps_all_distinct_messages(spark):
    rows = [
        (1, 1, "assistant", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "user", "c"), (1, None, "user", "d")]
    rows += [(None, 0, "user", "e"), (None, 0, "user", "f")]
    turns = make_df(spark, rows, "conv_id long, turn long, role string, text string")
    conversations = gather_conversations(
        turns.withColumn("part", F.lit("old")), part_turns=2
    ).collect()
    assert {
        (*row[:2], *(message.text for message in row.messages)) for row in conversations
    } == {
        (1, 0, "a", None, "b"),
        (1, 1, "c"),
        (1, None, "d"),
        (None, None, "e"),
        (None, None, "f"),
    }
