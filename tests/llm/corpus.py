"""Small test corpora. All texts defined here are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from tests.support import sample_dir

TABLES = "documents", "embeddings", "pages", "labels"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\nno\u00a0break\u2003wide\x1fspace \x00 nul\n\n",
    "Ünï ÇØdé İstanbul ß 漢字 🦠 e\u0301 ▁ <s> #*$%&|<>",
    "x" * 70_000,
    "again " * 3000,
]
# Deliberately invalid UTF-8: unexpected bytes and truncated, overlong and surrogate sequences.
MALFORMED_TEXTS = [
    b"\x80",
    b"a\xffb \xc3\xa9\x80\x80 c",
    b"cut \xe2\x82",
    b"\xc0\xaf \xed\xa0\x80 \xf4\x90\x80\x80",
]


def prose(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_deleted] = [
            f"new{rng.randrange(10**6)}"
        ] * num_inserted
    return " ".join(words)


def sample_rows(table: str, *columns: str, size: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_dir(size)}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def connect_corpus_db(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection
