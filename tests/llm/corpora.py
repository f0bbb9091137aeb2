"""Generators for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "north": "sk ve rn ok ja ly ström dal".split(),
    "south": "ma ri lo zzi che gno ta pe".split(),
    "east": "да ро ви ну ск ое ли жа".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "1234 !?",
    "\x00",
    "naïve café 🙂 梦",
    "x" * 20_000,
]

_FRAGMENTS = [
    *(" ", "  ", "\n", "\t", " ", " ", "\x85", "\x00", "▁"),
    *(
        "a",
        "the",
        "ing",
        "The",
        "é",
        "ла",
        "梦",
        "🙂",
        "🧪",
        "'s",
        "1",
        "=",
        "-",
        ".",
        "?",
        '"',
    ),
    *("<|endoftext|>", "<s>", "<0x41>", "。", "#", "|"),
]


def words(seed: object, count: int, language: str = "north") -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_prose(seed: object, num_sentences: int, language: str = "north") -> str:
    """Generate sentences of six synthetic words each."""
    sentences = (words((seed, i), 6, language) for i in range(num_sentences))
    return " ".join(f"{' '.join(sentence).capitalize()}." for sentence in sentences)


def generate_low_quality_text(seed: int, num_words: int = 80) -> str:
    """Generate symbol-heavy, all-caps or repetitive text, depending on ``seed``."""
    base_words = words(seed, num_words)
    variants = [
        " ".join(f"{word}$$$" for word in base_words),
        " ".join(f"{word.upper()}!!" for word in base_words),
        " ".join(base_words[i // 20] for i in range(num_words)),
    ]
    return variants[seed % 3]


def generate_fuzz_strings(count: int) -> list[str]:
    """Generate random strings from fragments that are edge cases for tokenizers and splitters."""
    rng = random.Random(count)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return make_df(spark, enumerate(texts), DOCS_SCHEMA)
