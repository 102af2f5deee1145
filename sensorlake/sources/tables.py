"""File-backed tables with atomic writes.

Each write goes to a new directory and becomes visible only once a manifest references it::

    readings/commits/0000000007/manifest.json
    readings/00000005-3f2a.../city_key=3/day=2025-03-01/part-....parquet

A failed write therefore leaves the table unchanged, and readers keep a consistent snapshot.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.operators.ranking import get_latest_per_key
from sensorlake.schemas import LONG, TEXT, struct_of
from sensorlake.session import default_parallelism, settings, use_utc
from sensorlake.sources.datasets import create_empty_df
from sensorlake.sources.folders import Location
from sensorlake.sources.manifests import (
    CommitLog,
    Manifest,
    Part,
    filter_parts_by_days,
    count_parts_per_day,
    find_overlapping_parts,
    subtract_parts,
)

UNDATED = "undated"
FILE_COLUMNS = struct_of(file_path=TEXT, file_size=LONG, row_index=LONG)

_DEFINITION_FILE = "_definition.json"
_DEFAULT_CHUNK_MEGABYTES = 64

# By default, Spark launches one task per directory when listing files.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

WriteValidator = Callable[[DataFrame], None]


class SourceOffset(NamedTuple):
    """The position a write has reached in ``source``, committed atomically with the write."""

    source: str
    position: int


class Store(Protocol):
    """Storage interface for batch jobs, backed by either files or a database."""

    def read(self) -> DataFrame: ...

    def replace(self, df: DataFrame) -> None: ...

    def append(self, df: DataFrame) -> None: ...


class KeyedStore(Store, Protocol):
    """A store that holds one row per key."""

    def read(self, bookkeeping: bool = False) -> DataFrame: ...

    def read_city(self, city: str) -> DataFrame: ...

    def create(self) -> None: ...

    def upsert(self, df: DataFrame) -> None: ...


@dataclass(frozen=True)
class Table:
    """A table stored under ``path`` that supports appends and full overwrites."""

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"
    partition_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def manifest(self) -> Manifest:
        return self._commits.latest()

    def exists(self) -> bool:
        return self.last_write_no() > 0

    def last_write_no(self) -> int:
        return self.manifest().write_no

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame if nothing has been written."""
        use_utc(self.spark)
        paths = self.live_folders()
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.format).schema(self.schema)
        reader = reader.options(**self.read_options)
        if not self.partition_by:
            return reader.load(paths)
        return reduce(DataFrame.unionByName, map(reader.load, paths)).select(
            *self.schema.names
        )

    def append(self, df: DataFrame, mark: SourceOffset | None = None) -> None:
        """Append ``df``, unless an earlier write already reached the source offset ``mark``."""
        self._add(df, replaces=False, mark=mark)

    def replace(
        self,
        df: DataFrame,
        check: WriteValidator | None = None,
        mark: SourceOffset | None = None,
    ) -> None:
        """Overwrite the table with ``df``. ``check`` validates the output and raises to abort."""
        self._add(df, replaces=True, check=check, mark=mark)

    def live_folders(self) -> list[str]:
        """Return the data directories in the current snapshot."""
        return [self._folder_of(part) for part in self.manifest().parts]

    def superseded_folders(self) -> list[str]:
        """Return directories that new readers no longer use, for the storage owner to expire."""
        return self._commits.superseded()

    def free_superseded(self) -> None:
        """Delete superseded files written by this process, with no grace period for readers."""
        self._commits.free(grace_seconds=0)

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(Location(self.spark, self.path))

    def _folder_of(self, part: Part) -> str:
        return f"{self.path.rstrip('/')}/{part.folder}"

    def _add(
        self,
        df: DataFrame,
        replaces: bool,
        check: WriteValidator | None = None,
        mark: SourceOffset | None = None,
    ) -> None:
        """Write and commit ``df``, retrying on conflict to keep write numbers consecutive."""
        offsets = dict([mark] if mark else [])

        def add_part(manifest: Manifest, part: Part) -> Manifest | None:
            if manifest.write_no + 1 != part.write_no:
                return None
            base = (
                Manifest(part.folder) if replaces or not manifest.write_no else manifest
            )
            parts = [*base.parts, part] if part.days else base.parts
            return Manifest(
                base.lineage, part.write_no, parts, {**base.marks, **offsets}
            )

        while True:
            snapshot = self.manifest()
            if (
                mark
                and not replaces
                and snapshot.marks.get(mark.source, -1) >= mark.position
            ):
                return
            if self._store(df, snapshot.write_no + 1, add_part, check):
                return

    def _store(
        self,
        df: DataFrame,
        write_no: int,
        update_manifest: Callable[[Manifest, Part], Manifest | None],
        check: WriteValidator | None = None,
    ) -> bool:
        """Write a new directory and commit it via ``update_manifest``. Return False on conflict."""
        output_dir = Location(self.spark, self.path).new_folder(f"{write_no:08d}")
        try:
            with settings(df.sparkSession, _write_settings(self.spark)):
                days = self._write_files(df, output_dir.path, write_no)
            if check:
                reader = self.spark.read.schema(self.schema).options(
                    **self.read_options
                )
                check(
                    reader.load(output_dir.path, self.format, recursiveFileLookup=True)
                )
        except Exception:
            output_dir.remove_if_made_here()
            raise
        part = Part(output_dir.path.rpartition("/")[2], write_no, days)
        committed = self._commits.commit(
            lambda manifest: update_manifest(manifest, part)
        )
        if not (committed and days):
            output_dir.remove_if_made_here()
        return committed

    def _write_files(self, df: DataFrame, output_path: str, write_no: int) -> list[str]:
        """Write the data files and return the day partitions written."""
        writer = df.selectExpr(*self.schema.names).write.format(self.format)
        writer.options(**self.write_options).partitionBy(*self.partition_by).save(
            output_path
        )
        return [UNDATED]


@dataclass(frozen=True, kw_only=True)
class PartitionedTable(Table):
    """A Parquet table partitioned by city and day, designed for years of continuous writes.

    ``time`` is a SQL expression for the timestamp that determines a row's day partition, and
    ``city_folder`` is a SQL expression over ``city_name``. ``bookkeeping`` columns are always stored
    (null if missing from a write) but returned only on request. Each row also records its ``write_no``.

    Automatic tiered compaction limits the file count. Every ``fold_every`` writes are compacted
    together, then every ``fold_every`` of those results, and so on. A day that no longer receives
    writes is fully compacted. Each row is rewritten only a few times, and untouched days never are.
    """

    time: str = "NULL"
    city_folder: str = "'all'"
    bookkeeping: StructType = field(default_factory=StructType)
    fold_every: int = 16
    rebalances: bool = True

    @property
    def day(self) -> Column:
        """A row's day partition value: its UTC date, or ``UNDATED``."""
        return F.expr(f"coalesce(string(date({self.time})), '{UNDATED}')")

    def read(self, bookkeeping: bool = False) -> DataFrame:
        extra_cols = self.bookkeeping.names if bookkeeping else []
        return self._current(self.manifest().parts).selectExpr(
            *self.schema.names, *extra_cols
        )

    def read_city(self, city: str) -> DataFrame:
        """Return one city's rows, listing and scanning only the matching partitions."""
        city_key_sql = (
            f"SELECT string({self.city_folder}) FROM VALUES (:city) AS one(city_name)"
        )
        ((city_key,),) = self.spark.sql(city_key_sql, {"city": city}).collect()
        df = self._current(self.manifest().parts, city_key)
        return df.where(F.col("city_name") == city).selectExpr(*self.schema.names)

    def read_days(self, days: Collection[str]) -> DataFrame:
        return self._current(
            filter_parts_by_days(self.manifest().parts, days)
        ).selectExpr(*self.schema.names)

    def read_writes(self, manifest: Manifest, after: int) -> DataFrame:
        """Return the rows in ``manifest`` with ``write_no > after``, including all stored columns."""
        newer_parts = [part for part in manifest.parts if part.write_no > after]
        return self._scan(newer_parts).where(F.col("write_no") > after)

    def versions(self) -> DataFrame:
        """Return every row version in the live files, with its ``write_no`` and ``FILE_COLUMNS``."""
        if not (parts := self.manifest().parts):
            return create_empty_df(
                self.spark, struct_of(self._stored_schema, FILE_COLUMNS)
            )
        return self._scan(parts).select(
            "*", *[f"_metadata.{name}" for name in FILE_COLUMNS.names]
        )

    def stored_bytes(self) -> int:
        """Return the total size of the table's data files, including superseded ones."""
        if not self.exists():
            return 0
        options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
        files = self.spark.read.load(self.path, "binaryFile", **options)
        return files.agg(F.sum("length")).first()[0] or 0

    def append(self, df: DataFrame, mark: SourceOffset | None = None) -> None:
        self._rewrite(self._due_for_folding())
        super().append(df, mark)

    def compact(self) -> None:
        """Compact each day that spans multiple writes, validating the row count before commit."""
        parts = find_overlapping_parts(self.manifest().parts)
        if not self._rewrite(
            parts, check=make_row_count_validator(self._current(parts))
        ):
            self.compact()

    def remove(self, condition: Column, last_day: str | None = None) -> int:
        """Delete the rows matching ``condition`` and return the number deleted.

        Only day partitions with matching rows are rewritten. Days after ``last_day`` are not scanned.
        """
        parts = self.manifest().parts
        if last_day:
            parts = filter_parts_by_days(
                parts, {day for day in count_parts_per_day(parts) if day <= last_day}
            )
        deletes_by_day = dict(
            self._current(parts).where(condition).groupBy(self.day).count().collect()
        )
        if self._rewrite(
            filter_parts_by_days(parts, deletes_by_day),
            keep=~condition.eqNullSafe(True),
        ):
            return sum(deletes_by_day.values())
        return self.remove(condition, last_day)

    @property
    def _stored_schema(self) -> StructType:
        return struct_of(self.schema, self.bookkeeping, write_no=LONG)

    def _due_for_folding(self) -> list[Part]:
        manifest, span = self.manifest(), 1
        while manifest.write_no and manifest.write_no % (span * self.fold_every) == 0:
            span *= self.fold_every
        if span == 1:
            return []

        def get_recent_parts(num_writes: int) -> list[Part]:
            return [
                part
                for part in manifest.parts
                if part.write_no > manifest.write_no - num_writes
            ]

        active_days = count_parts_per_day(get_recent_parts(self.fold_every))
        deferred_parts = filter_parts_by_days(
            subtract_parts(manifest.parts, get_recent_parts(span)), active_days
        )
        return find_overlapping_parts(subtract_parts(manifest.parts, deferred_parts))

    def _rewrite(
        self,
        parts: Sequence[Part],
        keep: Column | None = None,
        check: WriteValidator | None = None,
    ) -> bool:
        """Rewrite ``parts`` into one directory. Return False if they were modified concurrently."""

        def replace_parts(manifest: Manifest, new_part: Part) -> Manifest | None:
            if subtract_parts(parts, manifest.parts):
                return None
            return replace(
                manifest, parts=subtract_parts([*manifest.parts, new_part], parts)
            )

        if not parts:
            return True
        df = self._current(parts) if keep is None else self._current(parts).where(keep)
        return self._store(
            df, max(part.write_no for part in parts), replace_parts, check
        )

    def _current(self, parts: Sequence[Part], city_key: str | None = None) -> DataFrame:
        return self._scan(parts, city_key)

    def _scan(self, parts: Sequence[Part], city_key: str | None = None) -> DataFrame:
        def get_part_path(part: Part) -> str:
            if not part.is_whole_folder:
                return f"{self._folder_of(part)}/{part.pattern(city_key or '*')}"
            return self._folder_of(part) + (f"/city_key={city_key}" if city_key else "")

        use_utc(self.spark)
        paths = list(map(get_part_path, parts))
        if city_key:
            paths = [path for path in paths if Location(self.spark, path).has_matches()]
        if not paths:
            return create_empty_df(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema)
        with settings(
            self.spark,
            {_LISTING_PARALLELISM_SETTING: str(default_parallelism(self.spark))},
        ):
            return reader.parquet(*paths, recursiveFileLookup=True)

    def _add(
        self,
        df: DataFrame,
        replaces: bool,
        check: WriteValidator | None = None,
        mark: SourceOffset | None = None,
    ) -> None:
        super()._add(df.drop("write_no"), replaces, check, mark)

    def _write_files(self, df: DataFrame, output_path: str, write_no: int) -> list[str]:
        defaults = {
            column.name: F.lit(None).cast(column.dataType)
            for column in self.bookkeeping
        }
        defaults["write_no"] = F.lit(write_no).cast("long")
        df = df.withColumns(
            {name: defaults[name] for name in defaults if name not in df.columns}
        )
        partition_cols = F.expr(
            f"string({self.city_folder}) AS city_key"
        ), self.day.alias("day")
        output_df = df.select(*self._stored_schema.names, *partition_cols)
        if self.rebalances:
            # Write one file per small partition and split large partitions across tasks.
            output_df = output_df.hint("rebalance", "city_key", "day")
        output_df.write.partitionBy("city_key", "day").parquet(output_path)
        day_dirs = Location(self.spark, f"{output_path}/city_key=*").names()
        return sorted({name.removeprefix("day=") for name in day_dirs})


@dataclass(frozen=True, kw_only=True)
class KeyedTable(PartitionedTable):
    """A merge-on-read table with one row per ``key``, which must determine the day and city partition.

    Upserts append row versions, and reads return the latest per key, ordered by the ``version``
    columns and then by write number. Upserts are therefore idempotent, so micro-batches are safe to
    replay. A day stored in a single directory is read without a shuffle.
    """

    key: Sequence[str]
    version: Sequence[str] = ()

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> KeyedTable | None:
        """Load the keyed table defined at ``path``, or return None if there is none."""
        definition_file = Location(spark, f"{path}/{_DEFINITION_FILE}")
        if not definition_file.exists():
            return None
        definition = json.loads(definition_file.read_text())
        schemas = {
            name: StructType.fromJson(definition[name])
            for name in ("schema", "bookkeeping")
        }
        return cls(spark, path, **definition | schemas)

    def create(self) -> None:
        """Save the table definition if it is new. Raise if a different one already exists."""
        existing_table = self.stored_at(self.spark, self.path)
        if existing_table is None:
            Location(self.spark, f"{self.path}/{_DEFINITION_FILE}").create_file(
                self._definition()
            )
        elif existing_table._definition() != self._definition():
            raise ValueError(
                f"{self.path} holds a table with other columns or another key"
            )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``. Its keys must be unique if the table has no ``version`` columns."""
        self.append(df)

    def _definition(self) -> str:
        schemas = {
            "schema": self.schema.jsonValue(),
            "bookkeeping": self.bookkeeping.jsonValue(),
        }
        layout = {"time": self.time, "city_folder": self.city_folder}
        return json.dumps({"key": self.key, "version": self.version} | layout | schemas)

    def _current(self, parts: Sequence[Part], city_key: str | None = None) -> DataFrame:
        """Deduplicate only days that span multiple parts, since keys are unique within a part."""
        if not (overlapping_parts := find_overlapping_parts(parts)):
            return self._scan(parts, city_key)
        deduped_df = get_latest_per_key(
            self._scan(overlapping_parts, city_key),
            self.key,
            [*self.version, "write_no"],
        )
        disjoint_parts = subtract_parts(parts, overlapping_parts)
        return (
            deduped_df.unionByName(self._scan(disjoint_parts, city_key))
            if disjoint_parts
            else deduped_df
        )

    def _add(
        self,
        df: DataFrame,
        replaces: bool,
        check: WriteValidator | None = None,
        mark: SourceOffset | None = None,
    ) -> None:
        if not self.exists():
            self.create()
        deduped_df = (
            get_latest_per_key(df, self.key, self.version) if self.version else df
        )
        super()._add(deduped_df, replaces, check, mark)


def make_row_count_validator(source_df: DataFrame) -> WriteValidator:
    def validate_row_count(written_df: DataFrame) -> None:
        if (source_count := source_df.count()) != (written_count := written_df.count()):
            raise RuntimeError(
                f"compaction read {source_count} rows but wrote {written_count}"
            )

    return validate_row_count


def _write_settings(spark: SparkSession) -> dict[str, str]:
    conf = {
        # Spark's default, INT96, has no statistics, which prevents data skipping on time filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # File count, not size, dominates the cost of small writes, so parallelize them too.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    # Spark splits large partitions into 64 MB chunks. Writes on a small cluster are often smaller
    # than that and would bottleneck on a single task, so set the target size to 1 MB per core.
    if default_parallelism(spark) < _DEFAULT_CHUNK_MEGABYTES:
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = (
            f"{default_parallelism(spark)}m"
        )
    return conf
