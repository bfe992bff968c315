"""Warehouse metadata files: a state snapshot per published batch, and start and end records for every batch.

Both kinds are numbered consecutively, so the latest is found with a few existence checks and no directory listing.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_rows
from tillhouse.sources.folders import Folder

BATCH_TABLE = "etl_load_batch"
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

_BATCH_SCHEMA = (
    "batch_number int, batch_id string, run_mode string, run_date date, source string, "
    "started_at timestamp, completed_at timestamp, status string"
)


class WarehouseMetadataStore:
    """Metadata for the warehouse at ``root``. ``state`` is the latest published state, or empty if there is none."""

    def __init__(self, root: Folder):
        self._states = root / "states"
        self._batches = root / BATCH_TABLE
        self.version = _find_last_sequence_number(
            lambda version: (self._states / _state_file_name(version)).exists()
        )
        self.state: dict = (
            json.loads(self._states.read_text(_state_file_name(self.version)))
            if self.version
            else {}
        )

    def last_batch_number(self) -> int:
        last_published = self.state["batch"]["batch_number"] if self.state else 0
        return last_published + _find_last_sequence_number(
            lambda offset: self._has(last_published + offset, RUNNING)
        )

    def add(self, batch: dict) -> None:
        """Write a batch's start or end record. Fails if that record already exists for the batch number."""
        self._batches.write_text(
            _batch_file_name(batch["batch_number"], batch["status"]), json.dumps(batch)
        )

    def publish(self, batch: dict, state: dict) -> None:
        """Atomically commit ``state`` and mark ``batch`` as successful. Fails if another writer committed first.

        A batch's success is recorded only in its state file until that state is superseded.
        """
        previous_batch = self.state.get("batch")
        if previous_batch and not self._has(previous_batch["batch_number"], SUCCESS):
            self.add(previous_batch)
        self._states.write_text(
            _state_file_name(self.version + 1), json.dumps(state | {"batch": batch})
        )
        self.version, self.state = self.version + 1, state | {"batch": batch}

    def batches(self) -> DataFrame:
        """Return one row per started batch, with its latest status."""
        records = self._as_rows([json.dumps(self.state["batch"])] if self.state else [])
        if self._batches.exists():
            records = records.union(
                self._batches.spark.read.schema(_BATCH_SCHEMA).json(self._batches.path)
            )
        latest = F.max_by(F.struct(*records.columns), F.col("status") != RUNNING).alias(
            "batch"
        )
        return records.groupBy("batch_number").agg(latest).select("batch.*")

    def last_batch(self) -> DataFrame:
        """Return the ``batches`` row for the most recently started batch. The warehouse must exist."""
        batch_number = self.last_batch_number()
        if batch_number == self.state["batch"]["batch_number"]:
            return self._as_rows([json.dumps(self.state["batch"])])
        status = FAILED if self._has(batch_number, FAILED) else RUNNING
        return self._as_rows(
            [self._batches.read_text(_batch_file_name(batch_number, status))]
        )

    def _has(self, batch_number: int, status: str) -> bool:
        return (self._batches / _batch_file_name(batch_number, status)).exists()

    def _as_rows(self, records: list[str]) -> DataFrame:
        json_df = literal_rows(
            self._batches.spark, [(record,) for record in records], "record string"
        )
        return json_df.select(
            F.from_json("record", _BATCH_SCHEMA).alias("batch")
        ).select("batch.*")


def _state_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _batch_file_name(batch_number: int, status: str) -> str:
    return f"{batch_number:08d}-{'started' if status == RUNNING else 'ended'}.json"


def _find_last_sequence_number(exists: Callable[[int], bool]) -> int:
    """Find the last number of a gapless sequence starting at 1 by exponential search. Return 0 if it is empty."""
    upper_bound = 1
    while exists(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda number: not exists(number),
        )
        - 1
    )
