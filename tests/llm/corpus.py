"""Small synthetic corpora and related test helpers."""

import random
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq

from staywise.sources.tables import create_small_dataframe

SYLLABLES = "ba be bo da de di fa fo ga ge ka ki la le lo ma mi na no pa pe ra ri sa so ta te tu va wi".split()


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Generate pseudo-words mixed with English stop words. Texts from different seeds share no passages."""
    rng = random.Random(seed)

    def generate_word(position):
        if position % 5 == 1:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(map(generate_word, range(num_words)))


def replace_words(text, positions, seed=0):
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"new{seed}x{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_held_out(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets == 0


def create_corpus_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, coalesced to two partitions."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(2)


def add_conflicting_columns(documents, *names):
    """Add columns that collide with an operator's output or temporary columns, plus a dotted name and a null column."""
    return documents.selectExpr(
        "*",
        *[f"'mine' AS `{name}`" for name in (*names, "_found", "a.b")],
        "NULL AS nothing",
    )


def read_sample_rows(folder, table="documents"):
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


LONG_TEXT = generate_text("long", 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  Leading and\ttrailing  \n\n",
    "It's we'll THEY'RE 12,345.6 (so?!)",
    "Ünï̈cödé İß ΣΟΦΟΣ 漢字かな 🙂 no break\x1c\x00\x85end",
    "<|endoftext|> and<|startoftext|>more",
    "a" * 3_000,
    "la " * 400,
    "same line\nsame line\n \n \nother line\r\nother line",
]
# Also covers a very long text, null IDs, one ID with two different texts, and an exact duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, LONG_TEXT),
    (None, generate_text("no id", 70)),
    (None, None),
    (101, generate_text("one", 70)),
    (101, generate_text("another", 70)),
    (102, generate_text("twice", 70)),
    (102, generate_text("twice", 70)),
]
