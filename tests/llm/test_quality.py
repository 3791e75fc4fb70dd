"""Test quality metrics against the reference implementation and filter predictions against held-out labels."""

import math
import random

import numpy as np
import pytest

from clickledger.llm.quality import (
    LikelihoodRatio,
    QualityRules,
    sample_trusted_documents,
)
from clickledger.llm.queries import fit_quality_rules, quality_verdicts, read_table
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, sample_rows
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ZERO_WEIGHT_RULES = QualityRules(LikelihoodRatio(np.zeros(16)))


def test_metrics_match_brute_force_on_sample_data(spark, sample):
    expected = [
        (doc_id, *compute_quality_metrics(text))
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    assert_same_rows(
        collect_sorted_rows(quality_verdicts(spark, sample), *METRIC_COLUMNS), expected
    )


def test_metrics_handle_edge_cases_and_threshold_boundaries(documents):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        prose(rng, 9),
        prose(rng, 10),
        prose(rng, 150_000),
        "a\na\n a\n \n \n\n\na\r\na",
    ]
    texts += [
        f"a b c d e {prose(rng, num_filler_words)} a b c d e"
        for num_filler_words in (39, 40)
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, None)]
    scored_df = ZERO_WEIGHT_RULES.judge(documents(rows, "n_words", "kept"))
    assert_same_rows(
        collect_sorted_rows(scored_df, *METRIC_COLUMNS),
        [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows],
    )
    passing_rows = [
        (*row, "mine", "mine")
        for row in rows
        if not compute_quality_metrics(row[1])[-1]
    ]
    assert_same_rows(
        ZERO_WEIGHT_RULES.keep(documents(rows, "row", "kept")).collect(), passing_rows
    )


def test_score_is_mean_log_likelihood_ratio_of_unigrams_and_bigrams(documents):
    model = LikelihoodRatio.fit(
        documents([(1, "a b"), (2, "a !!"), (3, None)]),
        documents([(1, "a b")]),
        prior=1,
    )
    trusted_log_ratio = math.log(2 / 1.5)
    raw_log_ratio = math.log(1 / 1.5)
    expected = [2 * trusted_log_ratio / 3, 2 * raw_log_ratio / 3, 0, 0]
    assert model.scores([b"a b", b"a!!", b"unseen", b""]) == pytest.approx(expected)


def test_likelihood_ratio_weights_are_zero_without_trusted_documents(documents):
    assert not LikelihoodRatio.fit(documents([(1, "a b")]), documents([])).weights.any()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_filter_accuracy_on_held_out_labels(spark, size):
    docs_df, labels_df = (
        read_table(spark, sample_dir(size), name) for name in ("documents", "labels")
    )
    scored_df = fit_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0")).judge(
        docs_df
    )
    held_out = (
        scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .select("quality", "base_failed", "kept")
        .collect()
    )
    assert (
        np.mean(
            [row.kept for row in held_out if row.quality == 1 and not row.base_failed]
        )
        >= 0.995
    )
    assert (
        np.mean(
            [row.kept for row in held_out if row.quality == 0 and not row.base_failed]
        )
        <= 0.05
    )


def test_trusted_sample_is_high_quality_non_toxic_and_size_limited(spark, documents):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
        (99, 1, 0),
    ]
    docs_df = documents([(doc_id, "text") for doc_id in range(7)])
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert collect_sorted_rows(sample_trusted_documents(docs_df, labels), "doc_id") == [
        (1,),
        (2,),
    ]
    assert sample_trusted_documents(docs_df, labels, max_documents=1).count() == 1
