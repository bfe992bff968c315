"""Test load jobs against their reference SQL, using dirty input and the large-table code paths."""

import itertools

import pytest

from tests.support import assert_matches_reference, collect_sorted_rows
from tillhouse.plans import dimensions, facts, load

# Surrogate key order is unspecified, so these jobs are compared without their first column.
KEYED_JOBS = {
    "store_members": dimensions.load_dim_store,
    "product_members": dimensions.load_dim_product,
    "customer_members": dimensions.load_dim_customer,
    "supplier_members": dimensions.load_dim_supplier,
    "promotion_members": dimensions.load_dim_promotion,
    "channel_members": dimensions.load_dim_channel,
    "fulfilment_center_members": dimensions.load_dim_fulfilment_center,
    "store_versions": dimensions.store_history,
    "product_versions": dimensions.product_history,
    "customer_versions": dimensions.customer_history,
    "supplier_versions": dimensions.supplier_history,
}


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_dimension_matches_reference_with_contiguous_keys(
    as_if_large, odd_source, name
):
    dim_df = KEYED_JOBS[name](as_if_large, odd_source)
    surrogate_key, business_key = dim_df.columns[:2]
    assert_matches_reference(dim_df.drop(surrogate_key), odd_source, name)

    start_date_expr = "effective_start_date_key" if name.endswith("versions") else "0"
    keys, ids, start_dates = zip(
        *collect_sorted_rows(dim_df, surrogate_key, business_key, start_date_expr)
    )
    assert list(keys) == list(range(len(keys)))
    assert ids[0] in ("UNKNOWN", "NONE")
    assert list(start_dates) == sorted(start_dates)


def test_insert_only_dimensions_match_reference_with_contiguous_keys(spark, odd_source):
    members_df = dimensions.load_insert_only_dimensions(spark, odd_source)
    assert_matches_reference(
        members_df.drop("member_key"), odd_source, "inserted_members"
    )
    sorted_rows = collect_sorted_rows(
        members_df, "dimension_name", "member_key", "coalesce(string(extract_date), '')"
    )
    for _, rows in itertools.groupby(sorted_rows, lambda row: row[0]):
        _, keys, extract_dates = zip(*rows)
        assert list(keys) == list(range(len(keys)))
        assert list(extract_dates) == sorted(extract_dates)
