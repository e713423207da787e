"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.building import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words  ",
    "It's  DONE.\n\n  They'll \t go\r\n",
    "no  break   em　 wide\u0085 next  ",
    "Ünï çödé ΟΔΟΣ İı 漢字 かな 😀 👩‍💻 é ́x",
    "nul\x00byte \x00 \x1c \x7f ▁mark ▁ ▁",
    "a <|endoftext|>  <|endoftext|>b <s> <unk> <0x41>",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "bucket sender owner row fingerprint content position range lane piece best draw dropped_id id_hash a.b"


def generate_text(seed: int, n_words: int) -> str:
    """Generate text with highly skewed word frequencies and occasional punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "ta re mi lo un der ök cha sé vin".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 5)))

    return "".join(
        generate_word() + rng.choice([" "] * 10 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    ).strip()


def replace_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition the DataFrame and add columns whose names collide with the operators' internal columns."""
    return df.repartition(3).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS.split())
    )


def make_documents_df(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Create a multi-partition DataFrame with conflicting columns from ``(doc_id, text)`` pairs."""
    return with_conflicting_columns(make_df("doc_id bigint, text string", *rows))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with edge-case, normal and very long text, a duplicate row, and duplicate, null and extreme IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 * seed) for seed in range(1, 40)),
        generate_text(0, 30_000),
    ]
    duplicates = [(900, "said twice"), (900, "said twice"), (900, "same id")]
    return [
        *enumerate(texts),
        *duplicates,
        (None, "no id"),
        (-(2**63), "a"),
        (2**63 - 1, "z"),
    ]
