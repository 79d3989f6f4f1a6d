"""A versioned Parquet table with atomic writes.

Every write goes to a new directory and is committed by a small version file that lists the table's
directories. A job that crashes or fails validation commits nothing, so readers still see the previous version.
Files are never deleted, and earlier versions stay readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from linekin.errors import DataCheckError
from linekin.functions.sieve import split_by_bloom_filter
from linekin.sources.scratch import write_parquet

DELETED = "is_deleted"
WRITTEN_IN = "written_in_version"
MAX_PATCHES = 8

Facts = dict[str, Any]


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    ``folders`` hold the base data. ``patches`` hold the upserts since the last overwrite, keyed by ``key``;
    those up to version ``compacted`` are already merged into the base data. Every version after ``last_load``
    changed rows by upsert only. ``facts`` is metadata recorded by the writing jobs, such as row counts.
    """

    number: int
    schema: str
    folders: list[str]
    last_load: int
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    facts: Facts = field(default_factory=dict)
    compacted: int = 0


class Table:
    """A versioned table stored at ``path``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = _VersionLog(spark, f"{self.path}/versions")

    def exists(self) -> bool:
        return self._log.latest_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the latest."""
        number = number or self._log.latest_number()
        if not number:
            raise DataCheckError(f"{self.path} has not been written yet")
        return self._log.read(number)

    def facts(self) -> Facts:
        """Return the latest version's metadata, or an empty dict if the table does not exist."""
        return self.version().facts if self.exists() else {}

    def read(self, number: int | None = None) -> DataFrame:
        """Read the table as of the given version, defaulting to the latest."""
        version = self.version(number)
        if not version.patches:
            return self._scan(version.folders, version.schema)
        schema = _with_metadata_columns(version.schema)
        patches = version.patches
        key = version.key

        def scan_uncompacted(names: Sequence[str]) -> DataFrame:
            return self._scan(names, schema).filter(col(WRITTEN_IN) > version.compacted)

        # The last patch is never superseded, and the first patch supersedes no other patch.
        merged_df = scan_uncompacted(patches[-1:])
        if len(patches) > 1:
            merged_df = _unreplaced(
                scan_uncompacted(patches[:-1]), scan_uncompacted(patches[1:]), key
            ).union(merged_df)
        if version.folders:
            candidate_df, unchanged_df = split_by_bloom_filter(
                self._scan(version.folders, schema), scan_uncompacted(patches), key
            )
            merged_df = unchanged_df.union(
                _unreplaced(candidate_df, scan_uncompacted(patches), key)
            ).union(merged_df)
        return merged_df.filter(f"{DELETED} IS NOT TRUE").drop(WRITTEN_IN, DELETED)

    def history(self, extra_schema: str = "", since: int = 0) -> DataFrame:
        """Return the latest rows or tombstone per key upserted after version ``since``, plus any extra columns."""
        version = self.version()
        schema = ", ".join(
            filter(None, [_with_metadata_columns(version.schema), extra_schema])
        )
        if not version.patches:
            return self._scan(version.folders[:1], schema).limit(0)
        upserts_df = self._scan(version.patches, schema).filter(col(WRITTEN_IN) > since)
        return (
            _unreplaced(upserts_df, upserts_df, version.key)
            if len(version.patches) > 1
            else upserts_df
        )

    def overwrite(
        self,
        rows: DataFrame,
        /,
        validate: Callable[[DataFrame], Facts] | None = None,
        **facts: Any,
    ) -> Version:
        """Replace all rows. ``validate`` checks the written data before commit and returns metadata or raises."""
        number = self._log.latest_number() + 1
        folders = [self._write(rows, number)]
        schema = _schema_ddl(rows)
        if validate:
            facts |= validate(self._scan(folders, schema))
        return self._log.publish(
            Version(number, schema, folders, last_load=number, facts=facts)
        )

    def append(self, rows: DataFrame, /, **facts: Any) -> Version:
        """Append rows, creating the table if it does not exist."""
        pending = self._next_version(_schema_ddl(rows), facts)
        folder = self._write(rows, pending.number)
        return self._log.publish(
            replace(
                pending, folders=[*pending.folders, folder], last_load=pending.number
            )
        )

    def upsert(
        self,
        changes_df: DataFrame,
        key: Sequence[str],
        notes: Sequence[str] = (),
        **facts: Any,
    ) -> Version:
        """Replace all rows for each key in ``changes_df``; a row with ``is_deleted`` set deletes them instead.

        Only the changes are written, as a patch. The ``notes`` columns are available in ``history`` but are not in
        the table schema. Patches are merged into one at ``MAX_PATCHES``, so reads do not slow down with each upsert.
        """
        pending = self._next_version(
            _schema_ddl(changes_df.drop(DELETED, *notes)), facts
        )
        if pending.patches and pending.key != list(key):
            raise DataCheckError(
                f"{self.path} is keyed by {pending.key}, not by {list(key)}"
            )
        patches = pending.patches
        if len(patches) >= MAX_PATCHES:
            upserts_df = self.spark.read.parquet(
                *map(self._folder, patches), mergeSchema=True
            )
            patches = [
                self._write(
                    _unreplaced(upserts_df, upserts_df, key).hint("rebalance"),
                    pending.number,
                    stamp=False,
                )
            ]
        return self._log.publish(
            replace(
                pending,
                patches=[*patches, self._write(changes_df, pending.number)],
                key=list(key),
            )
        )

    def record(self, **facts: Any) -> Version:
        """Commit a metadata-only version that adds ``facts``."""
        return self._log.publish(self._next_version(self.version().schema, facts))

    def compact(self) -> Version:
        """Rewrite the current rows into a single directory so that reads no longer have to apply patches."""
        pending = self._next_version(self.version().schema, {})
        return self._log.publish(
            replace(
                pending,
                folders=[self._write(self.read(), pending.number)],
                compacted=pending.number,
            )
        )

    def _next_version(self, schema: str, facts: Facts) -> Version:
        if not self.exists():
            return Version(1, schema, [], last_load=0, facts=facts)
        latest = self.version()
        if sorted(schema.split(", ")) != sorted(latest.schema.split(", ")):
            raise DataCheckError(
                f"{self.path} has the columns ({latest.schema}), not ({schema})"
            )
        return replace(latest, number=latest.number + 1, facts=latest.facts | facts)

    def _write(self, rows: DataFrame, number: int, stamp: bool = True) -> str:
        name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        write_parquet(
            rows.withColumn(WRITTEN_IN, lit(number)) if stamp else rows,
            self._folder(name),
        )
        return name

    def _scan(self, names: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._folder, names))

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"


class _VersionLog:
    """A table's commit log of numbered version files, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._folder, self._latest = log_dir, 0
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(log_dir).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def latest_number(self) -> int:
        """Return the latest version number. Numbers are contiguous, so exponential search avoids listing files."""
        step = 1
        while step:
            found = self._files.exists(self._file(self._latest + step))
            self._latest, step = (
                (self._latest + step, 2 * step) if found else (self._latest, step // 2)
            )
        return self._latest

    def read(self, number: int) -> Version:
        stream = self._files.open(self._file(number))
        try:
            fields = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        if fields["patches"] and "compacted" not in fields:
            raise DataCheckError(
                f"{self._folder} lists patches in the layout of release 0.1; build the table again"
            )
        return Version(**fields)

    def publish(self, version: Version) -> Version:
        temp_path = self._path(f"{self._folder}/{uuid.uuid4().hex}.draft")
        target_path = self._file(version.number)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(version)).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise DataCheckError(
                f"another job published version {version.number} in {self._folder} first"
            )
        return version

    def _file(self, number: int):
        return self._path(f"{self._folder}/{number:010d}.json")


def _unreplaced(
    rows: DataFrame, upserts_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows superseded by a later upsert. Deduplicating on both key and version lets Spark split a skewed join."""
    keys_df = upserts_df.select(
        struct(*key).alias("_key"), col(WRITTEN_IN).alias("_later")
    ).distinct()
    return rows.join(
        keys_df,
        (struct(*key) == col("_key")) & (col(WRITTEN_IN) < col("_later")),
        "left_anti",
    )


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)


def _with_metadata_columns(schema: str) -> str:
    return f"{schema}, {WRITTEN_IN} int, {DELETED} boolean"
