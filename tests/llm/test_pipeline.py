"""Test that each pipeline stage correctly transforms the previous stage's output and handles empty tables."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clickledger.llm import queries
from clickledger.session import materialize
from tests.llm.brute_force import (
    compute_capped_mixture,
    deduplicate_lines,
    near_duplicate_components,
    compute_quality_metrics,
    split_words,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, sample_rows
from tests.support import assert_same_rows


def run_stages(spark, docs_df, corpus_dir):
    for _, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            stage is corpus_pipeline.encode_pieces or result_df.dtypes == docs_df.dtypes
        )
        yield (docs_df := result_df).collect()


def to_id_text_pairs(rows):
    return [(row.doc_id, row.text) for row in rows]


def test_each_stage_produces_expected_output_on_sample_data(spark, sample):
    docs_df = queries.read_table(spark, sample, "documents")
    filtered, line_deduped, near_deduped, mixed, encoded = run_stages(
        spark, docs_df, sample
    )

    texts = dict(sample_rows("documents", "doc_id", "text"))
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    high_quality_ids = {
        doc_id
        for doc_id, quality in labels.items()
        if quality and not compute_quality_metrics(texts[doc_id])[-1]
    }
    assert {row.doc_id for row in filtered} & labels.keys() == high_quality_ids

    assert_same_rows(
        to_id_text_pairs(line_deduped),
        [
            (doc_id, text)
            for doc_id, _, _, text in deduplicate_lines(to_id_text_pairs(filtered))
        ],
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped)

    canonical_ids = {
        doc_id
        for doc_id, *_, is_canonical in near_duplicate_components(
            to_id_text_pairs(line_deduped), Fraction(4, 5)
        )
        if is_canonical
    }
    assert_same_rows(
        near_deduped, [row for row in line_deduped if row.doc_id in canonical_ids]
    )
    assert len(near_deduped) < len(line_deduped)

    source_sizes, sampled_sizes = Counter(), Counter()
    for rows, word_counts in ((near_deduped, source_sizes), (mixed, sampled_sizes)):
        for row in rows:
            word_counts[row.source] += len(split_words(row.text))
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    for source, target in compute_capped_mixture(source_sizes, weights, 1.5, 2).items():
        max_doc_words = max(
            len(split_words(row.text)) for row in near_deduped if row.source == source
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_words / 2 + 1
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2

    reference = SentencePieceProcessor(model_file=str(queries.piece_model_path()))
    expected = [(row.doc_id, reference.encode(row.text, add_eos=True)) for row in mixed]
    assert_same_rows([(row.doc_id, row.ids) for row in encoded], expected)
    assert all(row.round_trips for row in encoded)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, empty_corpus, stage
):
    clean_text = prose(random.Random(1), 40)
    rows = [
        (*row, None, None, None)
        for row in [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "no id"),
            *[(20, clean_text)] * 2,
        ]
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            ["kept", "row", "others", "size", "n_lines", "ids", "a.b"], F.lit("mine")
        )
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, materialize(docs_df), empty_corpus
    )
    assert "ids" in result_df.columns and (
        stage == "sentencepiece_encoding" or result_df.dtypes == docs_df.dtypes
    )
    copy_count = Counter(row.doc_id for row in result_df.collect())[20]
    assert copy_count in {"near_dedup": [1], "source_mixing": [2, 4]}.get(stage, [2])


def test_pipeline_returns_empty_result_for_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
