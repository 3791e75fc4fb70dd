"""Cluster publishers into behavioural segments."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.codes import is_affiliate_sale, is_attributed, is_mobile
from clickledger.models.behaviour import feature_vector
from clickledger.rules import LEGACY, Rules
from clickledger.session import materialize

CLUSTER_FEATURES = ("log_sales", "log_basket", "mobile_share")


def cluster_publishers(
    sales: DataFrame, n_clusters: int = 6, seed: int = 7, rules: Rules = LEGACY
) -> DataFrame:
    """Cluster publishers with k-means on standardized sales volume, basket size and mobile share."""
    n_sales = F.count("*")
    publishers = materialize(
        sales.filter(
            is_affiliate_sale(rules) & is_attributed(rules) & (F.col("igmb") > 0)
        )
        .groupBy("publisher_id")
        .agg(
            F.log(n_sales).alias("log_sales"),
            F.log(F.sum("igmb").cast("double") / n_sales).alias("log_basket"),
            (F.count_if(is_mobile(rules)) / n_sales).alias("mobile_share"),
        )
    )
    stats = publishers.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in CLUSTER_FEATURES]
    ).first()
    scaled = [
        (F.col(name) - mean) / std
        for name, (mean, std) in zip(CLUSTER_FEATURES, stats, strict=True)
        if std
    ]
    if not scaled:
        return publishers.withColumn("cluster", F.lit(0))

    features_df = publishers.withColumn("features", feature_vector(*scaled))
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
