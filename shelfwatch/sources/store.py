"""Parquet table storage with atomic, idempotent writes.

A table ``NAME`` uses ``NAME.parquet``, if present, as its base snapshot. Each later write goes to a new
subfolder of ``NAME/`` and is committed by creating an empty marker of the same name in ``NAME/_commits/``.
Readers therefore never see partial writes, and no files are ever overwritten or deleted. Each write has
an ID that a table accepts only once, which makes jobs safe to restart. A table supports only one writer
at a time.

Upserts are merge-on-read: only changed rows are written, and they supersede older versions at read time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Collection
from datetime import date, datetime
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.groups import latest, skew_safe_join, union_by_name
from shelfwatch.schemas import DAILY_TABLES, ROW_KEYS, TABLES
from shelfwatch.sources.files import Location
from shelfwatch.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

_UPSERTS_PER_COMPACTION = 4
_MARKERS_PER_FOLDER = 1_000


def make_timestamped_write_id(job_name: str, run_time: datetime) -> str:
    """Build the write ID for a job that runs once per timestamp."""
    return f"{job_name}-{run_time.isoformat().replace(':', '')}"


class Commit(NamedTuple):
    """A committed ``append``, ``replace`` or ``upsert``. ``absorbed`` counts earlier upserts compacted into it."""

    write_id: str
    mode: str
    path: str
    absorbed: int = 0


class Table:
    """A Parquet table in a store."""

    def __init__(self, store: Store, name: str):
        self.name = name
        self.schema = TABLES[name]
        self._store = store
        self._spark = store.spark
        self._folder = f"{store.root}/{name}"

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Full marker folders are immutable, so the store caches their contents."""
        commits = []
        for folder in map(self._marker_folder, count(0, _MARKERS_PER_FOLDER)):
            folder_commits = self._store.full_marker_folders.get(
                folder
            ) or self._commits_in(folder)
            commits += folder_commits
            if len(folder_commits) < _MARKERS_PER_FOLDER:
                return commits
            self._store.full_marker_folders[folder] = folder_commits

    def has_write(self, write_id: str) -> bool:
        return any(commit.write_id == write_id for commit in self.commits())

    def exists(self) -> bool:
        return bool(self._in_force())

    def paths(self, before: str | None = None) -> list[str]:
        """Return the data paths, oldest first, of the current snapshot or the one preceding write ``before``."""
        return self._paths_of(self._in_force(before))

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot or the one preceding write ``before``. A table that was never written is empty.

        If ``matching`` is given, rows are semi-joined against it before merging, so the rest of the table
        is never shuffled. It must contain only columns that upserts never change.
        """
        return self._rows_of(self._in_force(before), matching)

    def read_paths(self, paths: list[str]) -> DataFrame:
        if paths:
            return self._spark.read.schema(self.schema).parquet(*paths)
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return self._spark.range(1).selectExpr(*null_exprs).limit(0)

    def read_after(self, write_id: str) -> DataFrame:
        """Read the snapshot immediately after ``write_id`` was committed."""
        commits = self.commits()
        later_commits = commits[commits.index(self._commit(write_id)) + 1 :]
        return self.read(before=later_commits[0].write_id if later_commits else None)

    def written_by(self, write_id: str) -> DataFrame:
        """Read the rows written by a single commit."""
        return self.read_paths(self._paths_of([self._commit(write_id)]))

    def last_appended(self, before: str | None = None) -> DataFrame | None:
        """Return the latest non-empty append since the initial data or the last replace or upsert, if any."""
        appends = takewhile(
            lambda commit: commit.mode == "append", reversed(self._in_force(before)[1:])
        )
        appended_dfs = (self._rows_of([commit]) for commit in appends)
        return next((df for df in appended_dfs if not df.isEmpty()), None)

    def append(self, df: DataFrame, write_id: str) -> None:
        """Append ``df``, projected to the table's columns, unless ``write_id`` is already committed."""
        self._write(df, "append", write_id)

    def replace(self, df: DataFrame, write_id: str) -> None:
        """Replace the table with ``df``, which may be derived from it, unless ``write_id`` is already committed."""
        self._write(df, "replace", write_id)

    def upsert(self, df: DataFrame, write_id: str) -> None:
        """Upsert ``df``, which must have one row per key, unless ``write_id`` is already committed.

        Compaction is tiered: every fourth upsert merges the previous three, every sixteenth also merges the
        previous three compactions, and so on. Read and write amplification therefore grow only logarithmically
        with the number of upserts. Rows that never change are never rewritten.
        """
        upsert_count = 1 + len(
            list(
                takewhile(
                    lambda commit: commit.mode == "upsert", reversed(self.commits())
                )
            )
        )
        num_compacted = 0
        while upsert_count % _UPSERTS_PER_COMPACTION == 0:
            upsert_count, num_compacted = (
                upsert_count // _UPSERTS_PER_COMPACTION,
                num_compacted + _UPSERTS_PER_COMPACTION - 1,
            )
        previous_upserts = (
            [self.read_paths([path]) for path in self.paths()[-num_compacted:]]
            if num_compacted
            else []
        )
        self._write(
            self._newest([*previous_upserts, df]), f"upsert.{num_compacted}", write_id
        )

    def compact(self, write_id: str) -> None:
        """Compact many small writes into a single commit with well-sized files."""
        self.replace(self.read().hint("rebalance"), write_id)

    def superseded_paths(self) -> list[str]:
        """Return the folders of superseded, failed or in-progress writes. Cleanup is left to the caller."""
        return sorted(set(self._all_paths()) - set(self.paths()))

    def _all_paths(self) -> list[str]:
        return [
            path
            for path in self._children(self._folder)
            if not path.startswith(self._marker_folder(0))
        ]

    def _marker_folder(self, commit_index: int) -> str:
        return f"{self._folder}/_commits{commit_index // _MARKERS_PER_FOLDER or ''}"

    def _commits_in(self, marker_folder: str) -> list[Commit]:
        commits = []
        for marker in Location(self._spark, marker_folder).children():
            _commit_index, operation, _attempt_id, write_id = marker.split("-", 3)
            mode, _, num_compacted = operation.partition(".")
            commits.append(
                Commit(
                    write_id, mode, f"{self._folder}/{marker}", int(num_compacted or 0)
                )
            )
        return commits

    def _children(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in Location(self._spark, folder).children()]

    def _commit(self, write_id: str) -> Commit:
        for commit in self.commits():
            if commit.write_id == write_id:
                return commit
        raise KeyError(f"Table {self.name} has no finished write {write_id!r}.")

    def _in_force(self, before: str | None = None) -> list[Commit]:
        """Return the active commits, oldest first. The base snapshot counts as a commit."""
        active_commits = []
        for commit in takewhile(
            lambda commit: commit.write_id != before, self.commits()
        ):
            active_commits[
                (
                    0
                    if commit.mode == "replace"
                    else len(active_commits) - commit.absorbed
                ) :
            ] = [commit]
        if active_commits and active_commits[0].mode == "replace":
            return active_commits
        if self._store.parent:
            return self._store.parent.table(self.name)._in_force() + active_commits
        base_commit = Commit("", "replace", f"{self._folder}.parquet")
        return (
            [base_commit, *active_commits]
            if Location(self._spark, base_commit.path).exists()
            else active_commits
        )

    def _paths_of(self, commits: list[Commit]) -> list[str]:
        return [commit.path for commit in commits]

    def _rows_of(
        self, commits: list[Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        def read_commits(*selected_commits: Commit) -> DataFrame:
            df = self.read_paths(self._paths_of(list(selected_commits)))
            return (
                df
                if matching is None
                else skew_safe_join(
                    df, matching, matching.columns, df.columns, "left_semi"
                )
            )

        df = read_commits(*(commit for commit in commits if commit.mode != "upsert"))
        if upserts := [
            read_commits(commit) for commit in commits if commit.mode == "upsert"
        ]:
            keys = list(ROW_KEYS[self.name])
            df = df.join(
                union_by_name(upserts).select(*keys), keys, "left_anti"
            ).unionByName(self._newest(upserts))
        return df.select(*self.schema.names) if upserts or matching is not None else df

    def _newest(self, upserts: list[DataFrame]) -> DataFrame:
        """Merge ``upserts``, ordered oldest first, keeping the latest row for each key."""
        if len(upserts) == 1:
            return upserts[0]
        keys = ROW_KEYS[self.name]
        versioned = union_by_name(
            df.withColumn("_number", F.lit(version))
            for version, df in enumerate(upserts)
        )
        value_columns = [name for name in self.schema.names if name not in keys]
        return latest(versioned, keys, "_number", *value_columns).drop("_number")

    def _write(self, df: DataFrame, operation: str, write_id: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", write_id):
            raise ValueError(
                f"A write id may hold only letters, digits, '_', '.' and '-': {write_id!r}"
            )
        previous_commits = self.commits()
        if any(commit.write_id == write_id for commit in previous_commits):
            log.warning(
                "Table %s already has the write %s, which is not repeated.",
                self.name,
                write_id,
            )
            return
        name = (
            f"{len(previous_commits):09d}-{operation}-{uuid.uuid4().hex[:8]}-{write_id}"
        )
        self._save(df.select(*self.schema.names), name)
        if self.commits() != previous_commits:
            raise RuntimeError(
                f"Another job wrote to table {self.name} during the write {write_id!r}."
            )
        Location(
            self._spark, f"{self._marker_folder(len(previous_commits))}/{name}"
        ).touch()
        log.info("Table %s has taken the write %s.", self.name, write_id)

    def _save(self, df: DataFrame, name: str) -> None:
        df.write.parquet(f"{self._folder}/{name}")


class DailyTable(Table):
    """A table partitioned by ``created`` date as ``NAME/day=DAY/write=WRITE/`` to allow partition pruning."""

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days`` without listing other partitions."""
        df = self.read_paths(self._paths_of(self._in_force(), days))
        return df.filter(F.to_date("created").isin(*days))

    def _all_paths(self) -> list[str]:
        return self._day_paths(self._folder)

    def _day_paths(
        self, folder: str, days: Collection[date] | None = None
    ) -> list[str]:
        existing_partitions = (
            path for path in self._children(folder) if path.startswith(f"{folder}/day=")
        )
        partitions = (
            existing_partitions
            if days is None
            else (f"{folder}/day={day}" for day in days)
        )
        return [path for partition in partitions for path in self._children(partition)]

    def _paths_of(
        self, commits: list[Commit], days: Collection[date] | None = None
    ) -> list[str]:
        base_paths = [commit.path for commit in commits if not commit.write_id]
        committed_writes = {
            tuple(commit.path.rsplit("/", 1)) for commit in commits if commit.write_id
        }
        return base_paths + [
            path
            for folder in sorted({folder for folder, _ in committed_writes})
            for path in self._day_paths(folder, days)
            if (folder, path.rpartition("/write=")[2]) in committed_writes
        ]

    def _save(self, df: DataFrame, name: str) -> None:
        partitioned = df.withColumn("day", F.to_date("created")).hint(
            "rebalance", "day"
        )
        partitioned.withColumn("write", F.lit(name)).write.parquet(
            self._folder, "append", ["day", "write"]
        )


class Store:
    """A collection of tables under ``root``. With a ``parent``, each table is layered on top of the parent's."""

    def __init__(self, spark: SparkSession, root: str, parent: Store | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.parent = parent
        self.full_marker_folders: dict[str, list[Commit]] = {}

    def table(self, name: str) -> Table:
        return DailyTable(self, name) if name in DAILY_TABLES else Table(self, name)

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it does not exist. See ``Table.read``."""
        table = self.table(name)
        if not table.exists():
            raise FileNotFoundError(
                f"There is no table {name} in {(self.parent or self).root}."
            )
        return table.read(matching=matching)

    def read_all(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def sandbox(self) -> Store:
        """Create a zero-copy overlay of this store that writes to a scratch folder."""
        return Store(self.spark, create_scratch_folder(self.spark), parent=self)
