"""Synthetic documents, including edge cases, for testing the corpus operators."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flowsieve.sources.tables import create_small_df

_SYLLABLES = "an be cor di el fa gu hi jo ka lé mi nö or pu qui ra sí tu vo".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "bucket",
    "before",
    "block",
    "component",
    "content",
    "count",
    "identity",
    "kept",
    "key",
    "n_words",
    "place",
    "position",
    "row",
    "span",
    "spans",
    "a.b",
]


def make_text(seed, n_words=80):
    """Generate text from random synthetic words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[n : n + 12]) for n in range(0, n_words, 12))


def make_edge_case_rows():
    """Return rows covering nulls, blanks, unusual characters, long text, duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "É😀 a b İ\x00x   \x1c q\u0301 ΣΑΣ 漢字"),
        (905, make_text("long", 30_000)),
        (906, "x" * 100_000),
        (907, make_text("twice")),
        (907, make_text("twice")),
        (908, make_text("this")),
        (908, make_text("that")),
        (None, make_text("no id")),
        (None, None),
        (-5, make_text("negative")),
    ]


def documents(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) rows and add CONFLICTING_COLUMNS."""
    docs_df = create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def read_sample_rows(data_dir, table="documents"):
    """Read a sample table as (id, text) pairs."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def windows(words, width):
    return [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
