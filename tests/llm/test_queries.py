"""Test the built-in corpus queries against their reference SQL, on empty tables and through the CLI."""

import pytest

from clickledger.llm.__main__ import main
from clickledger.llm.definitions import DEFINITIONS
from clickledger.llm.queries import QUERIES
from tests.llm.corpus import connect_corpus_db
from tests.support import assert_same_rows, sample_dir


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
def test_cli_output_matches_reference_sql(spark, output, name):
    main([name, "--input", sample_dir("sf0.001"), "--output", output])
    result_df = spark.read.parquet(output)
    expected = connect_corpus_db(sample_dir("sf0.001")).sql(DEFINITIONS[name])
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_empty_result_for_empty_tables(spark, empty_corpus, name):
    assert QUERIES[name](spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"nearest_neighbours"}))
def test_query_handles_malformed_utf8_without_dropping_rows(
    spark, malformed_corpus, output, name
):
    QUERIES[name](spark, malformed_corpus).write.parquet(output)
    assert spark.read.parquet(output).count() == 12
