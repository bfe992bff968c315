"""Identity resolution for customers recorded under more than one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import ColumnKind, is_email, parse_columns
from tillhouse.model.schema import UNKNOWN_ID
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.sources.folders import materialise
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import RAW_CUSTOMERS, ROW_ID


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer ids linked by shared email addresses, directly or transitively.

    Uses all raw rows, including invalid ones. Each group is identified by its minimum id; an unlinked id is its own group.
    """
    raw_df = RawSource(spark, source_dir).read(RAW_CUSTOMERS)
    customers_df = parse_columns(
        raw_df, {"customer_id": ColumnKind.ID, "email": ColumnKind.TEXT}
    ).filter(F.col("customer_id") != UNKNOWN_ID)
    normalised_email = F.when(is_email("email"), F.lower("email")).alias("address")
    customer_emails_df = materialise(
        customers_df.groupBy("customer_id", normalised_email).agg(
            F.min(ROW_ID).alias(ROW_ID)
        ),
        "addresses",
    )

    # Linking each id to the minimum id for its email yields the same connected components as linking all pairs.
    with_email_df = customer_emails_df.filter("address IS NOT NULL")
    email_stats_df = with_email_df.groupBy("address").agg(
        F.min("customer_id").alias("b"), F.count("*").alias("ids")
    )
    edges_df = lookup(
        with_email_df, email_stats_df.filter("ids > 1"), "address", ROW_ID, "inner"
    ).selectExpr("customer_id AS a", "b")

    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "customer_id"
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    customer_groups_df = lookup(components_df, groups_df, "component", "customer_id")
    return (
        customer_emails_df.select("customer_id")
        .distinct()
        .join(customer_groups_df, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
