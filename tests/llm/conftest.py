import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import MALFORMED_TEXTS, TABLES, prose
from tests.support import sample_dir


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Reduce shuffle partitions: these operators run many small stages, where extra tasks only add overhead."""
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def documents(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text)`` pairs, with extra columns set to 'mine'."""

    def build_df(rows, *extra_columns):
        schema = ", ".join(
            [
                "doc_id long",
                "text string",
                *[f"`{name}` string" for name in extra_columns],
            ]
        )
        return spark.createDataFrame(
            [(*row, *["mine"] * len(extra_columns)) for row in rows], schema
        ).coalesce(3)

    return build_df


@pytest.fixture
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for filename in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_schema(f"{sample_dir('sf0.001')}/{filename}").empty_table(),
            corpus_dir / filename,
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def malformed_corpus(tmp_path_factory):
    """Write a synthetic corpus of 12 documents and 12 pages with invalid UTF-8, with three copies of each text."""
    corpus_dir = tmp_path_factory.mktemp("malformed-corpus")
    rng = random.Random(1)
    texts = [
        b"%b %b %b" % (invalid_bytes, prose(rng, 30).encode(), invalid_bytes)
        for invalid_bytes in MALFORMED_TEXTS
    ] * 3

    def build_string_array(template):
        return pa.array([template % text for text in texts]).view(pa.string())

    ids = list(range(len(texts)))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": build_string_array(b"%b"),
            "source": ["web"] * len(ids),
        },
        "labels": {"doc_id": [0], "quality": [1], "toxic": [0]},
        "pages": {
            "page_id": ids,
            "url": build_string_array(b"http://example.net/en/%b"),
            "html": build_string_array(b"<article><p>%b"),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
