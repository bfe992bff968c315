"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from tillhouse.operators.frames import literal_rows

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "size",
    "draw",
    "slice",
    "copies",
    "target",
    "weight",
    "score",
    "predicted",
    "label",
    "content",
    "digest",
    "kept",
    "keep_id",
    "row_id",
    "component_id",
    "spans",
    "length",
    "offset",
    "ids",
    "matches",
    "found",
    "host",
    "group",
    "groups",
    "part",
    "shard",
    "rank",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    " one  two\tthree\n",
    "no break space \x1c \x85",
    "ÄÖÜ İ ß ǅ 漢字 😀 é",
    "nul\x00byte",
    "x" * 70_000,
    "again " * 30_000,
    "12 34 !? -",
]


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame from texts or (doc_id, text) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return literal_rows(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'own' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")),
    )


def generate_random_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2), 10**9
        )
    return words
