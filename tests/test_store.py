import shutil
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark import TaskContext

from tests.support import collect_sorted_rows
from tillhouse.plans.maintenance import compact_warehouse
from tillhouse.sources.folders import Folder, current_snapshot, new_edition
from tillhouse.warehouse import store
from tillhouse.warehouse.store import (
    INCREMENTAL,
    REBUILD,
    Batch,
    Warehouse,
    WarehouseError,
)


@pytest.fixture
def location(spark, tmp_path) -> str:
    with Batch(spark, str(tmp_path), REBUILD) as batch:
        batch.append_with_identity("numbers", spark.range(3), "key")
    return str(tmp_path)


def read_stored_ids(spark, location):
    return [
        row_id
        for (row_id,) in collect_sorted_rows(
            Warehouse(spark, location).read("numbers"), "id"
        )
    ]


def read_batch_statuses(spark, location):
    return [
        status
        for _, status in collect_sorted_rows(
            Warehouse(spark, location).batches(), "batch_number", "status"
        )
    ]


def test_uncommitted_writes_are_invisible_to_other_readers(spark, location):
    with Batch(spark, location, INCREMENTAL) as batch:
        batch.append_with_identity("numbers", spark.range(3, 5), "key")
        assert batch.read("numbers").count() == 5
        assert read_stored_ids(spark, location) == [0, 1, 2]
        assert read_batch_statuses(spark, location) == ["SUCCESS", "RUNNING"]
    assert read_stored_ids(spark, location) == [0, 1, 2, 3, 4]
    assert (batch.rows_added("numbers"), batch.written("numbers").count()) == (2, 2)


def test_identity_keys_are_unique_and_increase_across_batches(spark, location):
    for numbers in (spark.range(0), spark.range(3, 50)):
        with Batch(spark, location, INCREMENTAL) as batch:
            batch.append_with_identity("numbers", numbers, "key")
    keys, numbers = zip(*collect_sorted_rows(batch.read("numbers")))
    assert len(set(keys)) == 50 and min(keys) > 0
    assert set(numbers[:3]) == {0, 1, 2}


def test_empty_append_adds_new_column_to_schema(spark, location):
    with Batch(spark, location, INCREMENTAL) as batch:
        batch.append_with_identity(
            "numbers", spark.range(0).selectExpr("id", "'x' AS note"), "key"
        )
    assert collect_sorted_rows(batch.read("numbers"), "id", "note") == [
        (0, None),
        (1, None),
        (2, None),
    ]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, location):
    def fail_first_attempt(record_batches):
        for index, record_batch in enumerate(record_batches):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            yield record_batch

    with Batch(spark, location, INCREMENTAL) as batch:
        numbers_df = spark.range(3, 100_000, numPartitions=3).mapInArrow(
            fail_first_attempt, "id bigint"
        )
        batch.append_with_identity("numbers", numbers_df, "key")
    totals_df = batch.read("numbers").selectExpr(
        "count(*)", "count(DISTINCT id)", "count(DISTINCT key)", "max(key)"
    )
    assert totals_df.first() == (100_000, 100_000, 100_000, batch.last_key("numbers"))
    assert batch.row_count("numbers") == 100_000


@pytest.mark.parametrize("run_mode", [INCREMENTAL, REBUILD])
def test_failed_batch_is_logged_and_leaves_data_unchanged(spark, location, run_mode):
    with pytest.raises(ZeroDivisionError), Batch(spark, location, run_mode) as batch:
        batch.replace("numbers", spark.range(9))
        raise ZeroDivisionError
    assert read_stored_ids(spark, location) == [0, 1, 2]
    assert read_batch_statuses(spark, location) == ["SUCCESS", "FAILED"]


def test_rebuild_resets_warehouse_but_retains_files_for_existing_readers(
    spark, location
):
    pre_rebuild_df = Warehouse(spark, location).read("numbers")
    with Batch(spark, location, REBUILD) as batch:
        batch.replace("others", spark.range(1))
    assert list(Warehouse(spark, location).tables) == ["others"]
    assert read_batch_statuses(spark, location) == ["SUCCESS"]
    assert pre_rebuild_df.count() == 3


def test_concurrent_loads_fail_on_second_commit(spark, location):
    with pytest.raises(WarehouseError, match="another load"), Batch(
        spark, location, INCREMENTAL
    ) as slow_batch:
        slow_batch.append_with_identity("numbers", spark.range(10, 11), "key")
        with Batch(spark, location, INCREMENTAL) as fast_batch:
            fast_batch.append_with_identity("numbers", spark.range(20, 21), "key")
    assert read_stored_ids(spark, location) == [0, 1, 2, 20]


def test_compaction_merges_only_small_folders_and_preserves_rows(spark, location):
    for numbers_df in (spark.range(3, 5), spark.range(5, 50), spark.range(50, 51)):
        with Batch(spark, location, INCREMENTAL) as batch:
            batch.append_with_identity("numbers", numbers_df, "key")
    compacted = compact_warehouse(spark, location, small_below=10)
    assert list(compacted.tables["numbers"].folders.values()) == [45, 6]
    assert compacted.tables["numbers"].last_key == batch.last_key("numbers")
    assert collect_sorted_rows(
        Warehouse(spark, location).read("numbers")
    ) == collect_sorted_rows(batch.read("numbers"))


def test_growing_table_is_compacted_and_rebucketed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLDERS_PER_MERGE", 3)
    monkeypatch.setattr(store, "ROWS_PER_BUCKET", 10)
    folder_counts = []
    for start, end in ((0, 2), (2, 4), (4, 6), (6, 200)):
        with Batch(spark, str(tmp_path / "it's here"), INCREMENTAL) as batch:
            batch.append(
                "ids",
                spark.range(start, end),
                layout=store.TableLayout(bucket_key="id", buckets=2),
            )
            assert collect_sorted_rows(batch.matching("ids", spark.range(-1, 300))) == [
                (row_id,) for row_id in range(end)
            ]
        folder_counts.append(len(batch.tables["ids"].folders))
    assert folder_counts == [1, 2, 1, 1] and batch.tables["ids"].layout.buckets >= 20
    with Batch(spark, batch.root.path, INCREMENTAL) as batch:
        assert collect_sorted_rows(batch.matching("ids", spark.range(198, 300))) == [
            (198,),
            (199,),
        ]
    assert spark.catalog.listTables(pattern="tillhouse*") == []


def test_new_batch_does_not_list_or_read_full_batch_history(
    spark, location, monkeypatch
):
    for batch_number in range(2, 3001):
        shutil.copy(
            Path(location, "states", "00000001.json"),
            Path(location, "states", f"{batch_number:08d}.json"),
        )
        Path(location, "etl_load_batch", f"{batch_number:08d}-started.json").touch()
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder: exists_calls.append(folder) or original_exists(folder),
    )
    monkeypatch.delattr(Folder, "names")
    batch = Batch(spark, location, INCREMENTAL)
    assert (batch.records.version, batch.number) == (3000, 3001) and len(
        exists_calls
    ) < 60


def test_snapshot_becomes_current_only_when_complete(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        current_snapshot(folder)
    with new_edition(folder) as first_snapshot:
        first_snapshot.write_text("old", "")
    with pytest.raises(ZeroDivisionError), new_edition(folder) as failed_snapshot:
        failed_snapshot.write_text("half", "")
        raise ZeroDivisionError
    assert current_snapshot(folder) == first_snapshot
    with new_edition(folder) as latest_snapshot:
        latest_snapshot.write_text("new", "é")
    assert current_snapshot(folder).names() == ["_SUCCESS", "new"]
    assert latest_snapshot.read_text("new") == "é"


def test_empty_pointer_falls_back_to_latest_complete_snapshot(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with new_edition(folder) as complete_snapshot:
        complete_snapshot.write_text("whole", "")
    (folder / "edition-000002").write_text("half", "")
    (folder / "CURRENT").fill_with("")
    assert current_snapshot(folder) == complete_snapshot


def test_sequential_ids_and_repeated_amounts_compress_well_and_are_readable_by_pyarrow(
    spark, tmp_path
):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "cast(hash(id) % 99 / 7 AS decimal(38,24)) AS amount"
    )
    with Batch(spark, str(tmp_path), REBUILD) as batch:
        batch.replace("amounts", df)
    (parquet_file,) = tmp_path.glob("amounts/*/*.parquet")
    assert parquet_file.stat().st_size < 200_000
    assert pyarrow.parquet.read_table(parquet_file)["amount"].to_pylist() == [
        row.amount for row in df.collect()
    ]
