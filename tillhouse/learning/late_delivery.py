"""Predict which deliveries will miss their promised delivery date."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.schema import DELIVERIES
from tillhouse.sources.folders import materialise, scratch_folder
from tillhouse.warehouse.star import open_star_schema

FIRST_SCORED_DAY = datetime.date(2025, 7, 1)

# Use only features known when the delivery date is promised, to avoid leakage. All are categorical,
# so identical examples can be aggregated into weighted rows.
FEATURES = {
    "carrier": "lower(delivery_partner)",
    "center": "fulfilment_center_id",
    "at_weekend": "weekday(promised_delivery_date) >= 5",
    "days_allowed": "least(greatest(datediff(promised_delivery_date, order_date), 0), 7)",
    "order_size": "floor(log2(1 + item_count))",
}
NUM_HASHED_FEATURES = 1 << 14
# The L2 penalty is equivalent to a Gaussian prior with this variance, so it weakens as the training set grows.
PRIOR_VARIANCE = 0.25


def late_delivery_model(
    spark: SparkSession,
    location: str,
    first_scored_day: datetime.date = FIRST_SCORED_DAY,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit a logistic regression on deliveries due before ``first_scored_day`` and score those due on or after it.

    The output includes the ``is_late`` label for evaluation. A carrier or center not seen in training has a
    zero coefficient and does not affect the score. The model is saved to ``model_dir`` and reloaded for
    scoring. ``model_dir`` must not already exist and defaults to a scratch directory.
    """
    deliveries_df = open_star_schema(spark, location).select(
        DELIVERIES,
        "delivery_id",
        "on_time_flag",
        "delivery_partner",
        "promised_delivery_date",
        "fulfilment_center_id",
        "order_date",
        "item_count",
    )
    features_df = materialise(
        deliveries_df.selectExpr(
            "delivery_id",
            "1 - on_time_flag AS is_late",
            f"promised_delivery_date < date '{first_scored_day}' AS is_past",
            *(
                f"string({feature_expr}) AS {name}"
                for name, feature_expr in FEATURES.items()
            ),
        ),
        "deliveries",
    )
    train_df = features_df.filter("is_past")
    scoring_df = features_df.filter("NOT is_past")

    train_count, late_count = train_df.agg(
        F.count("*"), F.count_if(F.col("is_late") == 1)
    ).first()
    if late_count in (0, train_count):
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed late rate.
        return scoring_df.select(
            "delivery_id",
            "is_late",
            F.lit((late_count + 1) / (train_count + 2)).alias("late_probability"),
        )

    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    classifier = LogisticRegression(
        labelCol="is_late",
        weightCol="count",
        regParam=1 / (PRIOR_VARIANCE * train_count),
        standardization=False,
        tol=1e-4,
    )
    model_dir = model_dir or scratch_folder(spark, "late-delivery-model").path
    classifier.fit(
        hasher.transform(train_df.groupBy(*FEATURES, "is_late").count())
    ).save(model_dir)
    return (
        LogisticRegressionModel.load(model_dir)
        .transform(hasher.transform(scoring_df))
        .select(
            "delivery_id",
            "is_late",
            vector_to_array("probability")[1].alias("late_probability"),
        )
    )
