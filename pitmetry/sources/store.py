"""The writable tables of a deployment, stored as plain Parquet directories.

Parquet files are immutable, so every write goes to a new numbered directory and becomes visible only
once its commit marker exists::

    <root>/<table>/writes/<prefix>/<shard>/<number>.<attempt>.<mode>.<label>/
    <root>/<table>/periods/in_period=<period>/write=<number>.<attempt>/      data files, if partitioned by period

This commit protocol makes writes atomic, lets a job read the table it is replacing, and makes labeled
writes idempotent: a retry with the same label is skipped. A table supports one writer at a time, any
number of readers, and one concurrent compaction.

A shard directory ("shelf" in method names) holds 100 writes, and a prefix directory holds 100 shards.
A micro-batch lists only the latest shard and the period partitions it affects, so its cost doesn't grow
with the number of earlier batches.
"""

from __future__ import annotations

import math
import secrets
import time
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.functions.clock import DAY, period_index
from pitmetry.schemas import Table
from pitmetry.session import configure_session
from pitmetry.sources.files import FileSystem, literal_glob
from pitmetry.sources.tables import TableSource, empty_table, conform_to_schema

# A table with this column is partitioned by it, and is read and replaced per partition.
PERIOD_COLUMN = "period"

APPEND = "append"
REPLACE = "replace"
COMPACT = "compact"
_COMMIT_MARKER = "_COMMITTED"


class Write(NamedTuple):
    """A committed write to a table. The random ``attempt`` ID avoids collisions with files left by failed writes.

    A compaction supersedes the appends from the number in its label through its own number.
    """

    number: int
    attempt: str
    mode: str
    label: str

    @property
    def key(self) -> str:
        """The unique identifier of this write within its table."""
        return f"{self.number:010d}.{self.attempt}"

    @property
    def folder(self) -> str:
        """The relative directory of this write, including its prefix and shard."""
        return f"{_get_key_prefix_path(self.key)}/{self.key}.{self.mode}.{self.label}"

    @property
    def writer(self) -> str:
        """The stream or job name in a ``<writer>-<batch>`` label. Each writer's batch numbers must increase."""
        writer, _, batch = self.label.rpartition("-")
        return writer if batch.isdecimal() else ""

    @property
    def batch(self) -> int:
        """The numeric suffix of the label."""
        return int(self.label.rpartition("-")[2])


class MissingTableError(LookupError):
    """Raised when a job requires a table that was never written."""


class CheckpointLostError(RuntimeError):
    """Raised when a checkpoint is missing, as batch IDs would restart at 0 and be skipped as already committed."""


class Store:
    """Tables under ``root``, optionally layered over the read-only tables of ``base``.

    A table initially contains its rows from ``base``, which are read in place and never copied.
    Appends add to the base rows, and a replacement supersedes them.

    Directories that this instance wrote and later replaced are deleted after the ``grace`` period, so
    in-flight reads can finish. Directories from earlier runs are never deleted; see :meth:`superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: TableSource | None = None,
        grace: timedelta = timedelta(hours=1),
    ):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self.base = base
        self._grace = grace
        self._files = FileSystem(spark, self.root)
        self._run = secrets.token_hex(6)
        self._leftovers: dict[str, deque[tuple[float, str]]] = {}

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed write or is inherited from the base source."""
        return self.last_write(table.name) is not None or self._in_base(table)

    def read(self, table: Table, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of the table. A derived table is empty until its first write.

        ``periods`` prunes the scan to those period partitions, or to those days if the table is
        partitioned by day. Rows from the base source are never pruned.
        """
        if PERIOD_COLUMN in table.columns:
            return self._scan(table, self._live_folders(table, periods))
        writes = self.writes(table.name)
        if not (writes or table.derived or self._in_base(table)):
            raise MissingTableError(f"no table {table.name} in {self.root}")
        return self.read_as_of(table, writes, periods)

    def read_as_of(
        self, table: Table, writes: list[Write], days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the snapshot from when :meth:`writes` returned ``writes``, ignoring later commits."""
        if any(write.mode == REPLACE for write in writes) or not self._in_base(table):
            return self.read_writes(table, writes, days)
        base_df = self.base.read(table)
        return (
            base_df.unionByName(self.read_writes(table, writes, days))
            if writes
            else base_df
        )

    def read_writes(
        self, table: Table, writes: list[Write], days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows of the given writes to a table that is not partitioned by period."""
        writes_dir, subdirs = f"{self.root}/{table.name}/writes", [
            write.folder for write in writes
        ]
        if days is not None:
            day_dirs = self._files.glob(
                writes_dir,
                *(f"{literal_glob(subdir)}/day=*[0-9]" for subdir in subdirs),
            )
            subdirs = [
                subdir for subdir in day_dirs if int(subdir.rpartition("=")[2]) in days
            ]
        return self._scan(table, [f"{writes_dir}/{subdir}" for subdir in subdirs])

    def append(self, table: Table, df: DataFrame, label: str = "") -> None:
        """Append ``df``, unless a write with this label is already committed."""
        self._commit(
            table.name, APPEND, label, lambda write: self._save(table, df, write)
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        label: str = "",
        periods: Collection[int] = (),
    ) -> None:
        """Overwrite the table with ``df``, unless a write with this label is already committed.

        If the table is partitioned by period, overwrite only the partitions present in ``df`` or listed in ``periods``.
        """
        replaced_dirs = self._live_folders(table, periods)
        if new_write := self._commit(
            table.name,
            REPLACE,
            label,
            lambda write: self._save(table, df, write, periods),
        ):
            self._remove_own_leftovers(table, replaced_dirs, new_write)

    def compact(self, table: Table, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Rewrite the appends since the last compaction as ``transform(df)``. Readers then skip the originals.

        Returns the number of appends compacted. Safe to run concurrently with a stream: compaction allocates
        no new write number and excludes the latest write, which the stream may still be processing.
        """
        latest_write = self.last_write(table.name)
        live_dirs = self._live_folders(table) if latest_write else {}
        appends = {
            path: write.number
            for path, write in live_dirs.items()
            if write.mode == APPEND and write < latest_write
        }
        write_numbers = set(appends.values())
        if len(write_numbers) < 2:
            return 0
        write = Write(
            max(write_numbers), self._new_attempt(), COMPACT, str(min(write_numbers))
        )
        self._save(table, transform(self._scan(table, appends)), write)
        self._finish(table.name, write)
        return len(write_numbers)

    def publish(self, name: str, save: Callable[[str], None]) -> str:
        """Write a new version of the model or export ``name`` using ``save``, commit it and return its path."""
        return self.path(
            name,
            self._commit(name, REPLACE, "", lambda write: save(self.path(name, write))),
        )

    def note(self, name: str, label: str) -> None:
        """Record ``label`` in the log ``name`` as a metadata-only commit."""
        self._finish(name, self._next_write(name, APPEND, label))

    def history(self, name: str) -> Iterator[Write]:
        """Yield the appends and replacements of ``name``, newest first. Shards are listed lazily."""
        for shard in self._shelves(name):
            yield from (
                write
                for write in self._on_shelves(name, [shard])
                if write.mode != COMPACT
            )

    def last_write(self, name: str) -> Write | None:
        """Return the latest append or replacement, if any."""
        return next(self.history(name), None)

    def writes(self, name: str, after: int = 0) -> list[Write]:
        """Return the live writes numbered above ``after``, oldest first, for a table not partitioned by period."""
        live_writes, max_number = [], math.inf
        for shard in self._shelves(name):
            if int(shard.replace("/", "")) * 100 > max_number:
                continue
            for write in self._on_shelves(name, [shard]):
                if after < write.number <= max_number:
                    live_writes.append(write)
                    max_number = (
                        write.batch if write.mode == COMPACT else write.number
                    ) - 1
                if write.mode == REPLACE or write.number <= after:
                    return live_writes[::-1]
        return live_writes[::-1]

    def has_write(self, name: str, label: str) -> bool:
        """Return whether an append or replacement with this label is committed."""
        target = Write(0, "", APPEND, label)
        for write in self.history(name) if label else ():
            if write.label == label:
                return True
            if (
                target.writer
                and write.writer == target.writer
                and write.batch < target.batch
            ):
                break
        return False

    def path(self, name: str, write: Write) -> str:
        """Return the directory of a write to the table or model ``name``."""
        return f"{self.root}/{name}/writes/{write.folder}"

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        path = f"{self.root}/_streams/{stream_name}"
        writes_glob = f"*/writes/*/*/*.{literal_glob(stream_name)}-*"
        if not self._files.exists(path) and self._files.glob(self.root, writes_glob):
            raise CheckpointLostError(
                f"the stream {stream_name} has written to {self.root}, but {path} is gone"
            )
        return path

    def superseded(self, table: Table) -> list[str]:
        """List the directories that no longer hold live rows, for a retention policy to expire."""
        if PERIOD_COLUMN in table.columns:
            return sorted(
                self._period_folders(table).keys() - self._live_folders(table)
            )
        writes = self._on_shelves(table.name, ["*/*"])
        # Always retain each writer's latest write: its label determines where to resume after a restart.
        latest_by_writer = {
            write.writer: write for write in reversed(writes) if write.mode != COMPACT
        }
        retained_writes = {*self.writes(table.name), *latest_by_writer.values()}
        return sorted(
            self.path(table.name, write)
            for write in writes
            if write not in retained_writes
        )

    def _in_base(self, table: Table) -> bool:
        return not table.derived and self.base is not None and self.base.exists(table)

    def _shelves(self, name: str) -> Iterator[str]:
        writes_dir = f"{self.root}/{name}/writes"
        for prefix in reversed(self._files.glob(writes_dir, "[0-9]*")):
            yield from reversed(self._files.glob(writes_dir, f"{prefix}/[0-9]*"))

    def _on_shelves(self, name: str, shards: Iterable[str]) -> list[Write]:
        """List committed writes in ``shards``, newest first. A compaction precedes the append with the same number."""
        markers = self._files.glob(
            f"{self.root}/{name}/writes",
            *(f"{shard}/*/{_COMMIT_MARKER}" for shard in shards),
        )
        writes = (
            Write(int(number), *rest)
            for number, *rest in (path.split("/")[2].split(".", 3) for path in markers)
        )
        return sorted(writes, key=_write_sort_key)

    def _period_folders(
        self, table: Table, periods: Collection[int] | None = None
    ) -> dict[str, Write]:
        periods_dir = f"{self.root}/{table.name}/periods"
        subdirs = self._files.glob(
            periods_dir,
            *(
                f"in_period={period}/*"
                for period in (["*"] if periods is None else periods)
            ),
        )
        keys = {
            f"{periods_dir}/{subdir}": subdir.rpartition("=")[2] for subdir in subdirs
        }
        committed = {
            write.key: write
            for write in self._on_shelves(
                table.name, set(map(_get_key_prefix_path, keys.values()))
            )
        }
        return {path: committed[key] for path, key in keys.items() if key in committed}

    def _live_folders(
        self, table: Table, periods: Collection[int] | None = None
    ) -> dict[str, Write]:
        """Map live directories to their writes: the latest replacement and later additions, per table or partition."""
        if PERIOD_COLUMN not in table.columns:
            return {
                self.path(table.name, write): write for write in self.writes(table.name)
            }
        live_dirs = {}
        replaced_periods = set()
        compacted_from = {}
        for path, write in sorted(
            self._period_folders(table, periods).items(),
            key=lambda item: _write_sort_key(item[1]),
        ):
            period = path.rpartition("/")[0]
            if (
                period in replaced_periods
                or write.mode == APPEND
                and write.number >= compacted_from.get(period, math.inf)
            ):
                continue
            live_dirs[path] = write
            if write.mode == REPLACE:
                replaced_periods.add(period)
            elif write.mode == COMPACT:
                compacted_from[period] = write.batch
        return live_dirs

    def _scan(self, table: Table, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, table)
        return self.spark.read.schema(table.ddl).parquet(
            *map(literal_glob, paths), recursiveFileLookup=True
        )

    def _new_attempt(self) -> str:
        return self._run + secrets.token_hex(3)

    def _next_write(self, name: str, mode: str, label: str) -> Write:
        latest_write = self.last_write(name)
        return Write(
            latest_write.number + 1 if latest_write else 1,
            self._new_attempt(),
            mode,
            label,
        )

    def _commit(
        self, name: str, mode: str, label: str, save: Callable[[Write], None]
    ) -> Write | None:
        if self.has_write(name, label):
            return None
        write = self._next_write(name, mode, label)
        save(write)
        self._finish(name, write)
        return write

    def _finish(self, name: str, write: Write) -> None:
        self._files.touch(f"{self.path(name, write)}/{_COMMIT_MARKER}")

    def _save(
        self, table: Table, df: DataFrame, write: Write, periods: Collection[int] = ()
    ) -> None:
        df = conform_to_schema(df, table)
        path = self.path(table.name, write)
        if PERIOD_COLUMN in table.columns:
            periods_dir = f"{self.root}/{table.name}/periods"
            partition_cols = {"in_period": df[PERIOD_COLUMN], "write": F.lit(write.key)}
            # All partitions are new, so nothing is overwritten. Dynamic mode gives each writer its own staging directory.
            writer = (
                df.withColumns(partition_cols)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
            )
            writer.partitionBy(*partition_cols).parquet(periods_dir)
            for period in periods:
                self._files.make_folder(
                    f"{periods_dir}/in_period={period}/write={write.key}"
                )
        elif table.day_of:
            df.withColumn("day", period_index(df[table.day_of], DAY)).write.partitionBy(
                "day"
            ).parquet(path)
        else:
            df.write.parquet(path)

    def _remove_own_leftovers(
        self, table: Table, replaced_dirs: dict[str, Write], new_write: Write
    ) -> None:
        pending_deletes = self._leftovers.setdefault(table.name, deque())
        now = time.monotonic()
        for path, write in replaced_dirs.items():
            if write.attempt.startswith(self._run) and (
                PERIOD_COLUMN in table.columns or write.writer in ("", new_write.writer)
            ):
                pending_deletes.append((now + self._grace.total_seconds(), path))
        while pending_deletes and pending_deletes[0][0] <= now:
            self._files.remove_folder(pending_deletes.popleft()[1])


def _get_key_prefix_path(key: str) -> str:
    return f"{key[:6]}/{key[6:8]}"


def _write_sort_key(write: Write) -> tuple[int, bool]:
    return -write.number, write.mode != COMPACT
