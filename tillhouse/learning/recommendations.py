"""Product recommendations based on customers' purchase sequences.

The model combines association rules ("customers who bought a also bought b") with a popularity baseline:
a product's score for a customer is its share of all first purchases, plus the weighted confidence of each
rule that points to it from a product the customer has bought. The cost is linear in the number of purchases.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.model.schema import SALES, UNKNOWN_ID
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sequences import with_row_number
from tillhouse.session import run_concurrently, bounded_tasks, shuffle_partitions
from tillhouse.sources.folders import materialise
from tillhouse.sources.tables import ROW_ID
from tillhouse.warehouse.star import open_star_schema

FIRST_HOLDOUT_DAY = datetime.date(2025, 10, 1)
NUM_RECOMMENDATIONS = 10

RULE_WEIGHT = 0.25
# Longer purchase histories (e.g. shared cards) are salted into buckets of this size. Does not affect results.
PRODUCTS_PER_SALT_BUCKET = 1_000
# Estimated on-disk size of the pairs and candidates for one purchase. Only affects the number of tasks.
BYTES_PER_PURCHASE = 160

_SALTED_CUSTOMER_KEY = ("customer_id", "part")


class AssociationRuleConfig(NamedTuple):
    """Parameters for association rule mining.

    Each product a customer buys is paired with the next ``successors`` products. A rule needs at least ``min_support``
    pairs and a ``min_confidence`` fraction of its antecedent's pairs, so a product has at most
    ``1 / min_confidence`` rules.
    """

    successors: int = 4
    min_support: int = 2
    min_confidence: float = 0.01


def product_recommendations(
    spark: SparkSession,
    location: str,
    before: datetime.date = FIRST_HOLDOUT_DAY,
    offers: int = NUM_RECOMMENDATIONS,
    settings: AssociationRuleConfig = AssociationRuleConfig(),
) -> DataFrame:
    """Return the top-scoring unpurchased products for each known customer with sales ``before`` the cutoff date.

    The ranking is exact over all products sold before the cutoff. Products that no rule points to are scored on
    popularity alone, so only the most popular ones the customer has not bought need to be considered.
    """
    sales = open_star_schema(spark, location).select(
        SALES, "customer_id", "product_id", "full_date", ROW_ID
    )
    known_sales = sales.filter(
        f"customer_id != '{UNKNOWN_ID}' AND product_id != '{UNKNOWN_ID}'"
    )
    first_purchases = (
        known_sales.filter(F.col("full_date") < before)
        .groupBy("customer_id", "product_id")
        .agg(F.min("full_date").alias("day"), F.min(ROW_ID).alias(ROW_ID))
    )
    purchases = materialise(first_purchases, "purchases")
    with bounded_tasks(spark, purchases.count() * BYTES_PER_PURCHASE):
        popularity, history_sizes = run_concurrently(
            spark,
            [
                lambda: _compute_popularity(purchases),
                lambda: _get_history_sizes(purchases),
            ],
        )
        rules = _mine_association_rules(purchases, popularity, settings)
        evidence = union_all(
            [
                _build_purchase_evidence(purchases, history_sizes, rules),
                _get_popular_candidates(history_sizes, popularity, offers),
            ]
        )
        # Shuffle the evidence only once: each salt bucket is then aggregated, scored and cut to its top N locally.
        entries = evidence.repartition(
            shuffle_partitions(spark), *_SALTED_CUSTOMER_KEY
        ).selectExpr(*_SALTED_CUSTOMER_KEY, "inline(entries)")

    candidates = (
        entries.groupBy(*_SALTED_CUSTOMER_KEY, "product_id")
        .agg(
            F.expr(f"max(share) + {RULE_WEIGHT} * double(sum(confidence)) AS score"),
            F.expr("any(share IS NULL) AS is_owned"),
        )
        .filter("NOT is_owned")
    )
    recommendations = _top_n_by_score(
        _top_n_by_score(candidates, _SALTED_CUSTOMER_KEY, offers),
        ["customer_id"],
        offers,
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def _top_n_by_score(
    scored: DataFrame, partition_cols: Sequence[str], top_n: int
) -> DataFrame:
    score_window = Window.partitionBy(
        F.xxhash64(*partition_cols), *partition_cols
    ).orderBy(F.desc("score"), "product_id")
    return scored.withColumn("position", F.row_number().over(score_window)).filter(
        F.col("position") <= top_n
    )


def _evidence_struct_sql(
    product_sql: str, share_sql: str, confidence_sql: str = "0"
) -> str:
    """Build the SQL for a product's evidence struct. A null share marks a product the customer has already bought.

    Confidences are cast to decimal so that their sums, and therefore tie-breaking, are deterministic.
    """
    decimal_sql = f"cast({confidence_sql} AS decimal(7,6))"
    return f"struct({product_sql} AS product_id, double({share_sql}) AS share, {decimal_sql} AS confidence)"


def _get_history_sizes(purchases: DataFrame) -> DataFrame:
    """Return the number of ``products`` and salt buckets (``parts``) for each ``customer_id``."""
    sizes = purchases.groupBy("customer_id").agg(F.count("*").alias("products"))
    return materialise(
        sizes.withColumn(
            "parts", F.expr(f"ceil(products / {PRODUCTS_PER_SALT_BUCKET})")
        ),
        "histories",
    )


def _build_purchase_evidence(
    purchases: DataFrame, history_sizes: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build the ``entries`` for each purchase and its rules, packed into one row unless the customer is salted."""
    skewed_customers = materialise(
        history_sizes.filter("parts > 1").select("customer_id", "parts"),
        "long-histories",
    )
    with_bucket_counts = lookup(purchases, skewed_customers, "customer_id", ROW_ID)
    with_rules = lookup(
        with_bucket_counts, rules, "product_id", ROW_ID, key_scan=lambda _: purchases
    ).withColumn(
        "entries",
        F.expr(
            f"concat(array({_evidence_struct_sql('product_id', 'NULL')}), coalesce(consequents, array()))"
        ),
    )
    entry_groups_sql = (
        "if(parts IS NULL, array(entries), transform(entries, entry -> array(entry)))"
    )
    return _salt_evidence(
        with_rules.selectExpr(
            "customer_id", "parts", f"explode({entry_groups_sql}) AS entries"
        )
    )


def _salt_evidence(evidence: DataFrame) -> DataFrame:
    return evidence.selectExpr(
        "customer_id",
        "pmod(hash(entries[0].product_id), nvl(parts, 1)) AS part",
        "entries",
    )


def _mine_association_rules(
    purchases: DataFrame, popularity: DataFrame, settings: AssociationRuleConfig
) -> DataFrame:
    """Return the rule ``consequents`` for each ``product_id``.

    Purchases are numbered per customer and self-joined on customer and sequence number, which avoids skew from
    long histories.
    """
    numbered = with_row_number(
        purchases.drop(ROW_ID), ["customer_id"], ["day", "product_id"], "turn"
    )
    numbered = materialise(numbered.drop("day"), "turns")
    successor_keys = numbered.selectExpr(
        "customer_id",
        "product_id AS a",
        f"explode(sequence(turn + 1, turn + {settings.successors})) AS turn",
    )
    pairs = successor_keys.join(
        numbered.withColumnRenamed("product_id", "b"), ["customer_id", "turn"]
    ).selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    pair_counts = materialise(
        pairs.groupBy("a", "b").agg(F.count("*").alias("support")), "pairs"
    ).selectExpr("stack(2, a, b, b, a) AS (product_id, consequent)", "support")
    totals = materialise(
        pair_counts.groupBy("product_id").agg(F.sum("support").alias("pairs")), "totals"
    )
    frequent_pairs = lookup(
        pair_counts.filter(f"support >= {settings.min_support}"),
        totals,
        "product_id",
        "consequent",
    )
    confident_pairs = frequent_pairs.filter(
        f"support >= {settings.min_confidence} * pairs"
    )
    shares = popularity.selectExpr("product_id AS consequent", "share")
    rules = lookup(
        materialise(confident_pairs, "confident"), shares, "consequent", "product_id"
    )
    consequents = F.expr(
        f"collect_list({_evidence_struct_sql('consequent', 'share', 'support / pairs')}) AS consequents"
    )
    return rules.groupBy("product_id").agg(consequents)


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Return the ``share`` of all first purchases and the popularity ``rank`` for each ``product_id``."""
    ranked = with_row_number(
        purchases.groupBy("product_id").count(),
        [],
        [F.desc("count"), "product_id"],
        "rank",
    )
    share = F.col("count") / purchases.select(F.count("*")).scalar()
    return materialise(
        ranked.select("product_id", "rank", share.alias("share")), "popularity"
    )


def _get_popular_candidates(
    history_sizes: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return enough popular products per customer that ``top_n`` remain after excluding those already bought."""
    entry_sql = _evidence_struct_sql("product_id", "share")
    # Customers with a single salt bucket never need products beyond this rank.
    top_products = popularity.filter(
        f"rank <= {PRODUCTS_PER_SALT_BUCKET + top_n}"
    ).selectExpr(
        f"sort_array(collect_list(struct(rank, {entry_sql} AS entry))).entry AS entries"
    )
    regular_candidates = (
        history_sizes.filter("parts = 1")
        .crossJoin(F.broadcast(top_products))
        .withColumn(
            "entries", F.expr(f"slice(entries, 1, greatest(products + {top_n}, 1))")
        )
    )
    skewed_customers = history_sizes.filter("parts > 1")
    salt_buckets = skewed_customers.selectExpr(
        "*", "explode(sequence(1, parts)) AS part"
    ).repartition("customer_id", "part")
    ranks = salt_buckets.selectExpr(
        "customer_id",
        "parts",
        f"explode(sequence(part, products + {top_n}, parts)) AS rank",
    )
    skewed_candidates = lookup(
        ranks, popularity, "rank", "customer_id", "inner"
    ).withColumn("entries", F.expr(f"array({entry_sql})"))
    return _salt_evidence(regular_candidates).union(_salt_evidence(skewed_candidates))
