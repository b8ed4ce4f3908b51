"""Versioned Parquet tables that support overwrites and upserts with concurrent readers.

Each write creates a new data directory (a part), then commits a small version file listing the
table's parts. Readers see the previous version until that file exists, so an interrupted job leaves
the table unchanged. Upserts are merge-on-read: only changed rows are written, and readers take the
latest row per key. A table supports one writer at a time. A writer deletes only the superseded files
it wrote itself; `unused_parts` lists those left by earlier runs.
"""

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from roadbeat.operators.relational import (
    first_per_key,
    filter_by_values,
    union_all,
    null_safe_anti_join,
)
from roadbeat.sources.filesystem import Location
from roadbeat.sources.folders import (
    append_partitioned,
    partition_and_sort,
    read_partitioned,
)

# Tombstone flag: upserting a row with this column set to true deletes its key.
DELETED_COLUMN = "deleted"

# Above this part count, recent small parts are compacted into one.
MAX_PARTS = 8

# How long a superseded version is retained for active readers.
READER_GRACE_S = 3600

_VERSIONS_DIR = "_versions"
_PART_PREFIX = "rows-"

KeyFilter = Callable[[DataFrame], DataFrame]


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch. A table commits each batch once, even if it is replayed."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a table. A table without a `key` is an append-only log.

    Set `is_sparse` when many tasks each produce a few rows, to rebalance them into fewer files.
    """

    key: tuple[str, ...] = ()
    folders: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    is_sparse: bool = False


LOG_LAYOUT = TableLayout(is_sparse=True)


@dataclass(frozen=True)
class _Version:
    number: int = -1
    schema: dict = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table at `path`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = LOG_LAYOUT,
        grace_s: float = READER_GRACE_S,
    ):
        self.spark = spark
        self.layout = layout
        self._root = Location(spark, path)
        self._grace_s = grace_s
        self._own_files: dict[str, Location] = {}
        self._superseded: deque[tuple[float, Location]] = deque()
        self._published: _Version | None = None

    def exists(self) -> bool:
        """Return whether a version has been committed."""
        return bool(self._current().parts)

    def has_other_content(self) -> bool:
        """Return whether the path contains anything other than table parts and version files."""
        return any(
            not name.startswith((_VERSIONS_DIR, _PART_PREFIX))
            for name in self._root.names()
        )

    def require_absent(self) -> None:
        """Raise `FileExistsError` if the path is in use, ignoring files from an interrupted first write."""
        if self.exists() or self.has_other_content():
            raise FileExistsError(f"{self._root.path} is in use already")

    def unused_parts(self) -> list[str]:
        """List parts not in the current version. They are safe to delete once no reader or writer is active."""
        in_use = self._current().parts
        unused = (
            name
            for name in self._root.names()
            if name.startswith(_PART_PREFIX) and name not in in_use
        )
        return sorted(f"{self._root.path}/{name}" for name in unused)

    def notes(self) -> dict[str, int]:
        """Return the metadata stored with the current version, such as the writer's clock."""
        return self._current().notes

    def version(self) -> int:
        """Return the current version number, which increases with every write."""
        return self._current().number

    def holds(self, batch: MicroBatch | None) -> bool:
        """Return whether `batch` has already been committed to this table."""
        return (
            batch is not None
            and self._current().batches.get(batch.stream_id, -1) >= batch.number
        )

    def read(self, key_filter: KeyFilter | None = None, **key: object) -> DataFrame:
        """Read the current version, applying `key_filter` and any key values given; None matches all.

        Filters must reference only key columns, because they are pushed down to each part before merging.
        The first partition column also accepts a list of path-safe names; only those partitions are listed.
        """
        version = self._current()
        if not version.parts:
            raise FileNotFoundError(f"there is no table at {self._root.path}")
        key = {column: value for column, value in key.items() if value is not None}
        part_dfs = [
            filter_by_values(self._read_part(version, part, key), **key)
            for part in version.parts
        ]
        df, *delta_dfs = map(key_filter, part_dfs) if key_filter else part_dfs
        if delta_dfs:
            changes_df = self._newest_rows(delta_dfs)
            if self.layout.key:
                df = null_safe_anti_join(df, changes_df, self.layout.key)
            df = df.unionByName(_drop_tombstones(changes_df))
        return df.drop(DELETED_COLUMN)

    def create(self, df: DataFrame) -> None:
        """Write the first version, failing if the path is already in use."""
        self.require_absent()
        self.replace(df)

    def replace(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        in_ranges: bool = False,
        **metadata: int,
    ) -> None:
        """Overwrite the table with `df`.

        For partitioned tables, set `in_ranges` to skip the shuffle if `df` is already range-partitioned
        by the table's partition and sort columns.
        """
        if not self.holds(batch):
            version = self._current()
            self._publish(
                version,
                [self._write_part(df, in_ranges)],
                _schema_of(df),
                batch,
                metadata,
            )

    @contextmanager
    def replacing(self, df: DataFrame, in_ranges: bool = False) -> Iterator[DataFrame]:
        """Stage an overwrite, yield the staged rows, and commit if the `with` block succeeds."""
        version = self._current()
        part = self._write_part(df, in_ranges)
        try:
            yield read_partitioned(
                self.spark, f"{self._root.path}/{part}", df.schema, self.layout.folders
            )
        except Exception:
            self._own_files.pop(part).remove()
            raise
        self._publish(version, [part], _schema_of(df))

    def upsert(
        self, df: DataFrame, batch: MicroBatch | None = None, in_ranges: bool = False
    ) -> None:
        """Insert or update rows by key, creating the table if it does not exist.

        Keys in `df` must be unique. Columns not in the table schema are ignored.
        For `in_ranges`, see `replace`.
        """
        if not self.holds(batch):
            version = self._current()
            self._publish_change(
                version, self._write_change(version, df, in_ranges), df, batch
            )

    @contextmanager
    def staging(
        self, df: DataFrame, batch: MicroBatch | None = None
    ) -> Iterator[DataFrame]:
        """Stage an upsert, yield the staged rows, and commit if the `with` block succeeds.

        Staged rows are not visible to `read` until the commit. This lets a job update other
        tables first without recomputing the rows.
        """
        version = self._current()
        part = self._write_change(version, df)
        yield read_partitioned(
            self.spark, f"{self._root.path}/{part}", df.schema, self.layout.folders
        )
        self._publish_change(version, part, df, batch)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows to a table without a key, creating it if it does not exist."""
        if self.layout.key:
            raise ValueError("a table with a key is upserted, not appended to")
        self.upsert(df, batch)

    def _current(self) -> _Version:
        if (
            self._published
            and not (self._root / _version_file(self._published.number + 1)).exists()
        ):
            return self._published
        versions_dir = self._root / _VERSIONS_DIR
        name = (versions_dir / "*.json").last_match()
        return (
            _Version(**json.loads((versions_dir / name).read_text()))
            if name
            else _Version()
        )

    def _read_part(
        self, version: _Version, part: str, filters: Mapping[str, object]
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema).add(DELETED_COLUMN, "boolean")
        return read_partitioned(
            self.spark,
            f"{self._root.path}/{part}",
            schema,
            self.layout.folders,
            filters,
        )

    def _newest_rows(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key across `part_dfs`, including tombstones."""
        if len(part_dfs) == 1 or not self.layout.key:
            return union_all(part_dfs)
        numbered_df = union_all(
            df.withColumn("part_no", lit(i)) for i, df in enumerate(part_dfs)
        )
        return first_per_key(numbered_df, self.layout.key, [desc("part_no")]).drop(
            "part_no"
        )

    def _write_part(self, df: DataFrame, in_ranges: bool = False) -> str:
        partition_by = self.layout.folders
        sort_by = self.layout.order
        part = _PART_PREFIX + uuid.uuid4().hex
        location = self._root / part
        if partition_by:
            append_partitioned(
                partition_and_sort(df, partition_by, sort_by, in_ranges=in_ranges),
                location.path,
                partition_by,
            )
        elif sort_by:
            df.repartitionByRange(*sort_by).sortWithinPartitions(
                *sort_by
            ).write.parquet(location.path)
        elif self.layout.is_sparse:
            df.hint("rebalance").write.parquet(location.path)
        else:
            df.write.parquet(location.path)
        self._own_files[part] = location
        return part

    def _write_change(
        self, version: _Version, df: DataFrame, in_ranges: bool = False
    ) -> str:
        if not version.parts:
            return self._write_part(_drop_tombstones(df), in_ranges)
        if (
            not _column_types(version.schema).items()
            <= _column_types(_schema_of(df)).items()
        ):
            raise ValueError(
                f"columns {df.dtypes} differ from those of the table at {self._root.path}"
            )
        return self._write_part(df, in_ranges)

    def _publish_change(
        self, version: _Version, part: str, df: DataFrame, batch: MicroBatch | None
    ) -> None:
        self._publish(
            version, [*version.parts, part], version.schema or _schema_of(df), batch
        )
        if len(version.parts) >= MAX_PARTS:
            self._merge_recent_parts()

    def _merge_recent_parts(self) -> None:
        """Compact recent parts into one, starting at the first that is no larger than all newer parts combined."""
        version = self._current()
        sizes = [(self._root / part).size() for part in version.parts]
        start_index = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            None,
        )
        if start_index is None:
            return
        df = self._newest_rows(
            [self._read_part(version, part, {}) for part in version.parts[start_index:]]
        )
        if start_index == 0:
            df = _drop_tombstones(df)
        if not self.layout.folders and not self.layout.order:
            df = df.hint("rebalance")
        self._publish(
            version,
            [*version.parts[:start_index], self._write_part(df)],
            version.schema,
        )

    def _publish(
        self,
        previous: _Version,
        parts: list[str],
        schema: dict,
        batch: MicroBatch | None = None,
        metadata: Mapping[str, int] | None = None,
    ) -> None:
        batches = previous.batches | ({batch.stream_id: batch.number} if batch else {})
        version = _Version(
            previous.number + 1,
            schema,
            parts,
            batches,
            {**previous.notes, **(metadata or {})},
        )
        name = _version_file(version.number)
        location = self._root / name
        location.create_text(json.dumps(asdict(version)))
        self._published, self._own_files[name] = version, location
        self._discard_own_files(in_use={name, *parts})

    def _discard_own_files(self, in_use: set[str]) -> None:
        """Delete this instance's superseded files after the grace period. Files from earlier runs are kept."""
        now = time.monotonic()
        for name in self._own_files.keys() - in_use:
            self._superseded.append((now, self._own_files.pop(name)))
        while self._superseded and now - self._superseded[0][0] >= self._grace_s:
            self._superseded.popleft()[1].remove()


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the upserts and tombstones that turn `old_df` into `new_df`. Keys must not be null."""
    value_cols = [name for name in new_df.columns if name not in key]
    record = struct(lit(True).alias("present"), *value_cols)
    joined_df = old_df.select(*key, record.alias("old")).join(
        new_df.select(*key, record.alias("new")), list(key), "full"
    )
    return joined_df.filter(~col("old").eqNullSafe(col("new"))).select(
        *key,
        *(col("new")[name].alias(name) for name in value_cols),
        col("new").isNull().alias(DELETED_COLUMN),
    )


def _version_file(number: int) -> str:
    return f"{_VERSIONS_DIR}/{number:012d}.json"


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.filter(~col(DELETED_COLUMN).eqNullSafe(True))
        if DELETED_COLUMN in df.columns
        else df
    )


def _schema_of(df: DataFrame) -> dict:
    return (
        StructType([column for column in df.schema if column.name != DELETED_COLUMN])
        .toNullable()
        .jsonValue()
    )


def _column_types(schema: dict) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(schema)
    }
