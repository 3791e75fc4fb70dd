"""From raw documents to a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the corpus folder. All stages except the last
preserve their input columns, regardless of name. Empty input produces empty output, and texts are never
truncated.

    spark-submit --py-files clickledger.zip corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.lines import remove_repeated_lines
from clickledger.llm.mixing import Mixer, document_sizes, mixed_documents
from clickledger.llm.near_duplicates import NearDuplicateDetector
from clickledger.llm.pieces import PieceModel
from clickledger.llm.queries import (
    fit_quality_rules,
    piece_model_path,
    read_table,
    source_targets,
)
from clickledger.llm.tasks import repartition_small_input
from clickledger.session import build_session, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and blank texts. Duplicates get the same result."""
    return fit_quality_rules(docs, read_table(spark, sf_dir, "labels")).keep(
        repartition_small_input(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by at least three rows from all but the largest ID, and recompute ``n_chars``.

    No rows are dropped. Null text becomes an empty string, and rows with a null ID keep all their lines.
    """
    cleaned = remove_repeated_lines(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per cluster of near-duplicates (80% overlap in five-word shingles).

    Rows with no words or a null ID are never matched.
    """
    return NearDuplicateDetector().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, at most twice each, until every source meets its target, then shuffle them into shards.

    Null counts as a separate source. Rows with no words or a null ID are excluded; duplicates are sampled together.
    """
    sizes = document_sizes(docs)
    return mixed_documents(
        docs, Mixer(whole_documents=True).draw(sizes, source_targets(sizes))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, ``n_tokens``, ``ids``, byte ``offsets`` and ``round_trips``.

    Null or empty text encodes to just the EOS token, and duplicate rows are encoded identically.
    """
    encoded = PieceModel.load(piece_model_path()).encode(docs, round_trip=True)
    round_trips = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias(
        "round_trips"
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "source", n_tokens, "ids", "offsets", round_trips)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing intermediate results as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
