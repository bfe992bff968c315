import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from tillhouse.operators.components import connected_components
from tillhouse.operators.first_wins import (
    can_mark_in_place,
    count_duplicates,
    keep_first_rows,
    mark_first_in_place,
    mark_first_rows,
)
from tillhouse.operators.frames import literal_rows, join_summaries, top_rows
from tillhouse.operators.lookup import lookup, exclude_existing_keys
from tillhouse.operators.numbering import repartition_by_bucket, assign_surrogate_keys
from tillhouse.operators.sequences import (
    with_floored_balance,
    with_row_number,
    with_previous_row,
)
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.session import bounded_tasks, map_concurrently
from tillhouse.sources.folders import (
    Folder,
    materialise,
    materialise_result,
    temporary_scratch,
)


def test_keep_first_rows_deduplicates_by_key_including_nulls(spark):
    df = literal_rows(
        spark, [("a", 3), ("a", 1), (None, 5), (None, 2), ("b", 4)], "key string, n int"
    )
    assert collect_sorted_rows(keep_first_rows(df.repartition(3), ["key"], ["n"])) == [
        (None, 2),
        ("a", 1),
        ("b", 4),
    ]


@pytest.mark.parametrize("contends", ["true", "id % 7 = 5", "key IS NOT NULL"])
def test_mark_first_rows_is_exact_and_avoids_skew_on_hot_and_null_keys(
    as_if_large, contends
):
    df = as_if_large.range(300_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    )
    marked_df = mark_first_rows(df, ["key"], "id", "is_first", contends)

    aggregates = F.count("is_first"), F.expr("collect_list(id) FILTER (WHERE is_first)")
    _, sizes, first_ids = zip(
        *marked_df.groupBy(F.spark_partition_id()).agg(*aggregates).collect()
    )
    expected_df = df.filter(contends).groupBy("key").agg(F.min("id"))
    assert sorted(itertools.chain(*first_ids)) == sorted(
        first_id for _, first_id in expected_df.collect()
    )
    assert (
        sum(sizes) == 300_000
        and max(sizes) < 1.2 * sum(sizes) / len(sizes)
        and len(sizes) == 8
    )


@pytest.mark.parametrize("row_id", ["id - 9000", "xxhash64(id)"])
@pytest.mark.parametrize("contends", ["true", "nullif(n % 3, 0) = 1"])
def test_in_place_marking_matches_shuffle_marking_for_any_row_ids(
    spark, row_id, contends
):
    df = spark.range(20_000).selectExpr(
        f"{row_id} AS n", "nullif(hash(id) % 6000, 7) AS key"
    )
    args = df, ["key"], "n", "is_first", contends
    assert collect_sorted_rows(mark_first_in_place(*args)) == collect_sorted_rows(
        mark_first_rows(*args)
    )


def test_sparse_or_duplicate_row_ids_are_not_marked_in_place(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        dfs = [
            spark.range(20_000).selectExpr(f"{row_id} AS n")
            for row_id in ("id", "xxhash64(id)", "id DIV 2")
        ]
        assert [can_mark_in_place(df, "n") for df in dfs] == [True, False, False]


def test_bounded_tasks_scales_partitions_and_restores_session_config(spark):
    conf_keys = "spark.sql.files.maxPartitionBytes", "spark.sql.shuffle.partitions"
    original_values = list(map(spark.conf.get, conf_keys))
    with bounded_tasks(spark, 1000):
        assert list(map(spark.conf.get, conf_keys)) == original_values
    with pytest.raises(ZeroDivisionError), bounded_tasks(spark, 50_000, per_task=1000):
        assert list(map(spark.conf.get, conf_keys)) == ["1000", "50"]
        raise ZeroDivisionError
    assert list(map(spark.conf.get, conf_keys)) == original_values


@pytest.mark.parametrize(
    "number", ["id", "nullif(hash(id) % 300, 5)", "xxhash64(id % 900)", "bigint(NULL)"]
)
def test_count_duplicates_is_exact_for_any_integers(spark, number):
    df = spark.range(1000).selectExpr(f"{number} AS n")
    assert collect_sorted_rows(count_duplicates(df, "n")) == collect_sorted_rows(
        df, "count(n) - count(DISTINCT n)"
    )


def is_stored(rows) -> bool:
    return Folder(rows.sparkSession, rows.inputFiles()[0]).exists()


def test_temporary_scratch_removes_only_its_own_tables_across_threads_on_failure(spark):
    outer_df = materialise(spark.range(3))
    with pytest.raises(ZeroDivisionError), temporary_scratch():
        scoped_dfs = map_concurrently(spark, [outer_df, outer_df], materialise)
        assert all(map(is_stored, scoped_dfs))
        raise ZeroDivisionError
    assert is_stored(outer_df) and not any(map(is_stored, scoped_dfs))


def test_materialise_result_drops_intermediates_and_keeps_result_until_scope_exit(
    spark,
):
    intermediate_dfs = []

    def double_ids():
        intermediate_dfs.append(materialise(spark.range(3)))
        return intermediate_dfs[0].selectExpr("id * 2 AS id")

    with temporary_scratch():
        result_df = materialise_result(spark, double_ids, "doubled")
        assert collect_sorted_rows(result_df) == [(0,), (2,), (4,)] and not is_stored(
            intermediate_dfs[0]
        )
    assert not is_stored(result_df)


def test_join_summaries_is_null_safe(spark):
    left_df = literal_rows(spark, [("a", 1), (None, 2)], "key string, x int")
    right_df = literal_rows(spark, [("b", 3), (None, 4)], "key string, y int")
    assert collect_sorted_rows(join_summaries([left_df, right_df], ["key"])) == [
        (None, 2, 4),
        ("a", 1, None),
        ("b", None, 3),
    ]


def test_top_rows_are_numbered_in_order(spark):
    assert collect_sorted_rows(top_rows(spark.range(100), 3, F.desc("id"))) == [
        (1, 99),
        (2, 98),
        (3, 97),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_shuffle_lookup_matches_join_and_avoids_skew_on_hot_and_null_keys(
    as_if_large, how
):
    df = as_if_large.range(600_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    )
    dim_df = as_if_large.range(4000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup(df, dim_df, "key", "id", how)

    checksum_exprs = ("count(*)", "bit_xor(xxhash64(id, key, value))")
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == df.join(dim_df, "key", how).selectExpr(*checksum_exprs).first()
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / len(partition_sizes)


@pytest.mark.parametrize("threshold", ["-1", "1000", "10m"])
def test_existing_keys_are_excluded_at_any_broadcast_threshold(spark, threshold):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted_rows(
            exclude_existing_keys(spark.range(9998, 10_002), spark.range(10_000), "id")
        ) == [(10_000,), (10_001,)]


@pytest.mark.parametrize("files", [1, 40])
def test_fits_broadcast_rejects_large_highly_compressed_data(spark, files):
    stored_df = materialise(
        spark.range(200_000, numPartitions=files).selectExpr(
            "'same' AS a", "'same' AS b"
        )
    )
    assert fits_broadcast(stored_df.select("a")) and not fits_broadcast(stored_df)


def test_surrogate_keys_are_contiguous_and_independent_of_partition_count(spark):
    df = spark.range(1000).selectExpr(
        "string(id) AS name", "if(id < 10, id, NULL) AS key"
    )

    def assign_keys(num_partitions):
        with settings(
            spark,
            LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            return dict(
                assign_surrogate_keys(
                    repartition_by_bucket(df, "name"), "key", "name", last_key=9
                ).collect()
            )

    keys = assign_keys(3)
    assert sorted(keys.values()) == list(range(1000))
    assert all(keys[str(existing_key)] == existing_key for existing_key in range(10))
    assert keys == assign_keys(17)


def test_row_numbers_are_contiguous_across_partitions(as_if_large):
    numbered_df = with_row_number(
        as_if_large.range(500), [], [F.desc("id")], "position"
    )
    assert collect_sorted_rows(numbered_df, "position", "id") == [
        (position, 500 - position) for position in range(1, 501)
    ]


@pytest.fixture
def ledger():
    """Return (group, sequence number, opening, change) rows, with two groups large enough to span partitions."""
    rng = random.Random(2)
    group_sizes = {
        "a": 1,
        "b": 500,
        "c": 3,
        "d": 300,
        **{f"e{i}": rng.randint(1, 9) for i in range(40)},
    }
    return [
        (
            group,
            seq,
            Decimal(rng.randint(0, 200)) / 4,
            Decimal(rng.randint(-90, 88)) / 10,
        )
        for group, size in sorted(group_sizes.items())
        for seq in range(size)
    ]


def create_ledger_df(spark, ledger):
    schema = "grp string, turn int, opening decimal(24,10), change decimal(24,10)"
    return literal_rows(spark, random.Random(3).sample(ledger, len(ledger)), schema)


def test_row_numbers_restart_in_each_group(as_if_large, ledger):
    numbered_df = with_row_number(
        create_ledger_df(as_if_large, ledger), ["grp"], ["turn"], "position"
    )
    assert collect_sorted_rows(numbered_df, "grp", "turn", "position") == [
        (group, seq, seq + 1) for group, seq, *_ in ledger
    ]


def test_with_previous_row_lags_across_partitions(as_if_large, ledger):
    lagged_df = with_previous_row(
        create_ledger_df(as_if_large, ledger), ["grp"], ["turn"], ["change"], "previous"
    )
    expected = [
        (row[0], row[1], prev_row[3] if row[1] else None)
        for prev_row, row in itertools.pairwise([ledger[-1], *ledger])
    ]
    assert collect_sorted_rows(lagged_df, "grp", "turn", "previous.change") == expected


def test_floored_balance_matches_sequential_calculation(as_if_large, ledger):
    expected, balance = [], None
    for group, seq, opening, change in ledger:
        balance = max(0, (balance if seq else opening) + change)
        expected.append((group, seq, balance))
    balance_df = with_floored_balance(
        create_ledger_df(as_if_large, ledger),
        ["grp"],
        ["turn"],
        "opening",
        "change",
        "balance",
    )
    assert collect_sorted_rows(balance_df, "grp", "turn", "balance") == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1001 + n) for n in range(200)]
        + [(5, 5), (6, 5)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)
    ]
    expected: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    result_df = connected_components(literal_rows(spark, edges, "a bigint, b bigint"))
    components_df = result_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in components_df.collect()) == sorted(
        map(sorted, expected)
    )
