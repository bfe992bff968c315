"""Customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.schema import CUSTOMER, SALES
from tillhouse.sources.folders import materialise
from tillhouse.warehouse.star import open_star_schema

FEATURE_COLUMNS = ("recency_days", "transactions", "net_sales")
SEED = 1
MAX_ITERATIONS = 50
# Training converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def customer_value_clusters(
    spark: SparkSession, location: str, segments: int = 5
) -> DataFrame:
    """Return recency, transaction count, net sales and a k-means segment for each known customer with sales.

    Recency is measured from the latest sale in the dataset. The three features are log-transformed and
    standardised so that neither net sales nor a few very large accounts dominate the clustering.
    """
    star = open_star_schema(spark, location)
    totals = (
        star.facts(SALES)
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_sale"),
            F.count("*").alias("transactions"),
            F.sum("net_sales").cast("double").alias("net_sales"),
        )
    )
    known_customers = star.members(CUSTOMER).selectExpr("customer_id", "true AS known")
    buyers = materialise(totals.join(known_customers, "customer_id", "left"), "buyers")
    latest_sale_date = F.lit(buyers.agg(F.max("last_sale")).first()[0]).cast("date")
    customers = buyers.filter("known").withColumn(
        "recency_days", F.datediff(latest_sale_date, "last_sale")
    )

    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        # No feature varies across customers, so there is nothing to cluster.
        return customers.selectExpr("customer_id", *FEATURE_COLUMNS, "0 AS segment")
    scaled_features = F.array(
        [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(log_features, means, stddevs)
        ]
    )
    features = customers.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=segments,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="segment",
    ).fit(features)
    return model.transform(features).select("customer_id", *FEATURE_COLUMNS, "segment")
