"""Hadoop file system helpers, and scratch space on the cluster's shared storage.

A job replaces its output by writing a new snapshot folder and updating a pointer. It deletes only folders it created.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sizes import coalesce_if_tiny

POINTER_FILE = "CURRENT"
_SUCCESS_MARKER = "_SUCCESS"
_SNAPSHOT_PREFIX = "edition-"

# Parquet v2 is needed to dictionary-encode wide decimals and delta-encode ids. Small row groups keep files splittable.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 16 * 1024 * 1024,
}

# Scratch folders created in the innermost ``temporary_scratch`` context.
_temp_folders: ContextVar[list[Folder]] = ContextVar("temporary")
# Latest snapshot published per output path in the innermost ``latest_editions_only`` context.
_own_snapshots: ContextVar[dict[str, Folder]] = ContextVar("own_editions")


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system. It does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _located(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        file_system, path = self._located()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._located()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        file_system, path = self._located()
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = self._located()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._located()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if the file already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        temp_file.fill_with(text)
        temp_file.move_to(self / name)

    def fill_with(self, text: str) -> None:
        """Create or overwrite the small file at this path with ``text``."""
        file_system, path = self._located()
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        file_system, path = self._located()
        _, target_path = target._located()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise FileExistsError(target.path)


def _list_snapshots(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(_SNAPSHOT_PREFIX)]


@contextmanager
def new_edition(folder: Folder) -> Iterator[Folder]:
    """Yield a subfolder for the next snapshot version. On success, publish it by updating ``POINTER_FILE``."""
    versions = [
        int(name.removeprefix(_SNAPSHOT_PREFIX)) for name in _list_snapshots(folder)
    ]
    name = f"{_SNAPSHOT_PREFIX}{max(versions, default=0) + 1:06d}"
    yield folder / name
    (folder / name).write_text(_SUCCESS_MARKER, "")
    (folder / POINTER_FILE).fill_with(name)
    tracked_snapshots = _own_snapshots.get({})
    if folder.path in tracked_snapshots:
        _delete_folders([tracked_snapshots[folder.path]])
    tracked_snapshots[folder.path] = folder / name


@contextmanager
def latest_editions_only() -> Iterator[None]:
    """Delete each snapshot created in this context once it publishes the next one. Pre-existing snapshots are kept."""
    token = _own_snapshots.set({})
    try:
        yield
    finally:
        _own_snapshots.reset(token)


def current_snapshot(folder: Folder) -> Folder:
    """Return the latest snapshot published by ``new_edition``."""
    name = folder.read_text(POINTER_FILE) if (folder / POINTER_FILE).exists() else ""
    # The pointer file is empty while it is being overwritten, and stays empty if the job crashes mid-write.
    name = name or next(
        (
            snapshot
            for snapshot in reversed(_list_snapshots(folder))
            if (folder / snapshot / _SUCCESS_MARKER).exists()
        ),
        "",
    )
    if not name:
        raise FileNotFoundError(f"nothing is published in {folder.path}")
    return folder / name


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    folder = Folder(spark, _get_checkpoint_dir(spark)) / f"{purpose}-{uuid.uuid4().hex}"
    _temp_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete this context's scratch folders on exit. DataFrames that read them must not be used afterwards."""
    created_folders: list[Folder] = []
    token = _temp_folders.set(created_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        _delete_folders(created_folders)


def _delete_folders(folders: list[Folder]) -> None:
    for file_system, path in map(Folder._located, folders):
        file_system.delete(path, True)


def materialise(rows: DataFrame, purpose: str = "summary") -> DataFrame:
    """Write ``rows`` to shared scratch space and read it back, so it is computed once and survives executor loss."""
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, purpose))


def materialise_result(
    spark: SparkSession, job: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialise the result of ``job`` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark, purpose)
    with temporary_scratch():
        return _write_and_reload(job(), folder)


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS).parquet(folder.path)
    return coalesce_if_tiny(
        rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    )
