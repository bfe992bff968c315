"""Test sketch estimates against exact counts, and identity groups against manually derived results."""

from collections import Counter, defaultdict

from tests.support import get_reference_rows, collect_sorted_rows, write_source
from tillhouse.analytics.sketches import (
    approx_customer_reach,
    approx_delivery_time_quantiles,
)
from tillhouse.quality.identity import customer_identity_groups
from tillhouse.quality.profile import approx_hot_keys, raw_value_profile


def test_delivery_quantiles_are_within_rank_error_bound(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    minutes_by_partner = defaultdict(list)
    for delivery in get_reference_rows(source_dir, "load_fact_delivery_performance"):
        minutes_by_partner[delivery["delivery_partner"]].append(
            delivery["delivery_time_minutes"]
        )

    estimates = approx_delivery_time_quantiles(spark, source_dir).collect()
    assert len(estimates) == len(minutes_by_partner)
    for partner, delivery_count, *quantiles in estimates:
        assert delivery_count == len(minutes_by_partner[partner])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(sorted(minutes_by_partner[partner]), 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - probability * delivery_count) for rank in ranks)
                <= 0.005 * delivery_count + 1
            )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    counts = Counter(
        {
            " house": 10_000,
            "HOUSE": 10_000,
            "edge": 600,
            "cool": 530,
            None: 2_000,
            "": 1_000,
        }
    )
    customer_ids = [
        *counts.elements(),
        *(f"c{i}" for i in range(60_000 - counts.total())),
    ]
    source_dir = write_source(
        tmp_path,
        raw_sales_transactions=[
            {"customer_id": customer_id} for customer_id in customer_ids
        ],
    )
    hot_keys = collect_sorted_rows(approx_hot_keys(spark, source_dir))
    assert [(column, key, total) for column, key, _, total in hot_keys] == [
        ("customer_id", "EDGE", 60_000),
        ("customer_id", "HOUSE", 60_000),
    ]
    assert abs(hot_keys[0][2] - 600) <= 60 and abs(hot_keys[1][2] - 20_000) <= 60


def test_groups_customer_ids_transitively_by_shared_email(spark, tmp_path):
    # The email addresses are synthetic test data.
    customer_emails = [
        ("d", "1@x.test"),
        (" C", "1@X.TEST "),
        ("c", "2@x.test"),
        ("b", "2@x.test"),
        ("b", "3@x.test"),
        ("z", "3@x.test"),
        ("e", "broken"),
        ("f", "broken"),
        ("g", None),
        ("h", "4@x.test"),
        ("h", "4@x.test"),
        ("unknown", "4@x.test"),
        ("unknown", "1@x.test"),
        (None, "4@x.test"),
        ("i", "5@x.test"),
        ("j", "5@x.test"),
    ]
    source_dir = write_source(
        tmp_path,
        raw_customers=[
            dict(customer_id=customer_id, email=email)
            for customer_id, email in customer_emails
        ],
    )
    assert collect_sorted_rows(customer_identity_groups(spark, source_dir)) == sorted(
        (member, group[0], len(group))
        for group in ("BCDZ", "E", "F", "G", "H", "IJ")
        for member in group
    )


def test_empty_tables_return_no_estimates_but_profile_every_column(spark, empty_source):
    for report in (
        approx_customer_reach,
        approx_delivery_time_quantiles,
        approx_hot_keys,
        customer_identity_groups,
    ):
        assert report(spark, empty_source).isEmpty()
    assert Counter(
        row[2:] for row in raw_value_profile(spark, empty_source).collect()
    ) == {(0, 0, 0, 0, 0): 97}
