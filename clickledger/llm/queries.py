"""Queries that run each operator on a full table in a corpus directory, using production settings."""

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.lines import LineIndex
from clickledger.llm.main_text import MainText
from clickledger.llm.mixing import (
    Mixer,
    allocate_capped_targets,
    document_sizes,
    assign_cyclic_weights,
    source_sizes,
)
from clickledger.llm.near_duplicates import NearDuplicateDetector
from clickledger.llm.neighbours import BitIndex
from clickledger.llm.pieces import PieceModel
from clickledger.llm.quality import (
    LikelihoodRatio,
    QualityRules,
    sample_trusted_documents,
)
from clickledger.llm.substrings import remove_repeated_passages
from clickledger.llm.tasks import repartition_small_input
from clickledger.llm.token_counts import Vocabulary, count_tokens
from clickledger.llm.url_filter import ALLOW, BLOCK, UrlRules
from clickledger.llm.words import SPACES
from clickledger.operators.joins import broadcast_if_small
from clickledger.session import materialize

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model_path(tokenizer_dir: str | None = None) -> Path:
    """Return the model path under ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL


def fit_quality_rules(docs: DataFrame, labels: DataFrame) -> QualityRules:
    """Fit quality rules using ``docs`` as the raw corpus and ``labels`` to select the trusted sample."""
    return QualityRules(
        LikelihoodRatio.fit(docs, sample_trusted_documents(docs, labels))
    )


def source_targets(
    doc_sizes: DataFrame, share: float = 1.5, max_epochs: float = 2
) -> DataFrame:
    """Allocate ``share`` times the total word count across sources, cycling through weights 5, 2 and 1."""
    return materialize(
        allocate_capped_targets(
            assign_cyclic_weights(source_sizes(doc_sizes), SOURCE_WEIGHTS),
            share,
            max_epochs,
        )
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for each ``vec_id`` divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = BitIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document to meet the source targets, including repeats."""
    doc_sizes = document_sizes(read_table(spark, data_dir, "documents"))
    targets = source_targets(doc_sizes)
    samples = (
        Mixer()
        .draw(doc_sizes, targets)
        .select("doc_id", "source", F.col("words").alias("taken"))
    )
    doc_totals = doc_sizes.unionByName(samples, allowMissingColumns=True).groupBy(
        "doc_id", "source"
    )
    doc_totals = doc_totals.agg(
        F.max("size").alias("size"), F.zeroifnull(F.sum("taken")).alias("taken")
    )
    targets = broadcast_if_small(targets.withColumnRenamed("source", "target_source"))
    joined_df = doc_totals.join(
        targets, F.col("source").eqNullSafe(F.col("target_source"))
    )
    return joined_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows found in an earlier document, returning word counts and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace("text", rf"[{SPACES}]{{2,}}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents that share 85% of their five-word shingles."""
    return NearDuplicateDetector(Fraction(85, 100)).components(
        read_table(spark, data_dir, "documents")
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy word-piece tokenization."""
    vocabulary = Vocabulary.load(piece_model_path(tokenizer_dir))
    token_counts = count_tokens(
        repartition_small_input(read_table(spark, data_dir, "documents")), vocabulary
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = fit_quality_rules(docs, read_table(spark, data_dir, "labels")).judge(
        repartition_small_input(docs)
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = spark.range(1).select(
        F.inline(F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES]))
    )
    verdicts = UrlRules.build(rules.toDF("host", "path", "verdict")).judge(
        read_table(spark, data_dir, "pages")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least three documents, keeping them only in the last document."""
    docs = read_table(spark, data_dir, "documents")
    deduped_df = LineIndex.build(docs, min_length=20).drop_repeats(
        docs, min_documents=3
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = MainText.fit(pages).extract(repartition_small_input(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return hashes of each document's SentencePiece ids, including the trailing EOS id, and of the decoded text."""
    model = PieceModel.load(piece_model_path(tokenizer_dir))
    return model.encode(
        repartition_small_input(read_table(spark, data_dir, "documents")),
        round_trip=True,
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1))
        .cast("long")
        .alias("n_aligned_bytes"),
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


QUERIES = {
    query.__name__: query
    for query in (
        url_verdicts,
        page_texts,
        quality_verdicts,
        line_dedup,
        substring_dedup,
        near_duplicate_groups,
        source_mix,
        word_piece_counts,
        piece_round_trip,
        nearest_neighbours,
    )
}
