"""Tests that intermediate results are written only to the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickledger.session import materialize, get_shared_dir, run_concurrently
from tests.support import collect_sorted_rows


def test_materialized_dataframe_reads_from_checkpoint_dir(spark):
    df = materialize(spark.range(5).withColumn("token", F.uuid()))
    assert df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )
    assert collect_sorted_rows(df, "id") == [(i,) for i in range(5)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(9).count, spark.range(2).count) == [9, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(9).count, lambda: 1 / 0)
