"""Versioned Parquet tables with atomic commits.

Each write goes to a new numbered folder and becomes visible only once its commit marker exists, so readers
never see a partial write. Each table supports a single writer at a time.
Cleanup of old versions is left to the storage's retention policy.

Each version also stores metadata (``notes``): its schema and any state the writer needs to resume, such as
how much input has been processed. Metadata and data are committed together, so they are always consistent.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.sources.filesystem import Location

COMMIT_MARKER = "_COMMITTED"
METADATA_FILE = "_NOTES"
DAY_MARKER = "_DAY_"
DATE_PARTITION_COLUMN = "run_date"


class MissingTable(FileNotFoundError):
    """Raised when a job reads a table that no upstream job has written."""


def version_name(version: str) -> str:
    """Return the version's folder name, which is independent of the table location and sorts in version order."""
    return version.rpartition("/")[2]


class VersionedFolder:
    """A folder of numbered, timestamped versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        markers = Location(self.spark, f"{self.path}/*/{COMMIT_MARKER}").matches()
        return [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]

    def exists(self) -> bool:
        return bool(self.versions())

    def last_name(self) -> str | None:
        """Return the name of the latest committed version, or None if there is none."""
        return max(map(version_name, self.versions()), default=None)

    def last_number(self) -> int:
        """Return the number of the latest committed version, or 0 if there is none."""
        return int((self.last_name() or "0").partition("-")[0])

    def next_version(self) -> str:
        """Return a new version path, which readers ignore until it is passed to :meth:`commit`."""
        return f"{self.path}/{self.last_number() + 1:08d}-{datetime.now(UTC):%Y%m%d_%H%M%S}-{uuid.uuid4().hex[:8]}"

    def commit(self, version: str, **metadata: Any) -> None:
        Location(self.spark, f"{version}/{METADATA_FILE}").create(
            json.dumps(metadata).encode()
        )
        Location(self.spark, f"{version}/{COMMIT_MARKER}").create()

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the latest version."""
        files = [
            Location(self.spark, f"{version}/{METADATA_FILE}")
            for version in self.versions()[-1:]
        ]
        return json.loads(files[0].content()) if files and files[0].exists() else {}

    def _write(self, rows: DataFrame, keep_empty: bool, **metadata: Any) -> int:
        version = self.next_version()
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(version)
        rows_written = observation.get["rows"]
        if rows_written or keep_empty:
            self.commit(
                version,
                schema=rows.schema.jsonValue(),
                written=rows_written,
                **metadata,
            )
        return rows_written

    def _read(self, paths: list[str]) -> DataFrame:
        """Read ``paths``, using the committed schema if available to avoid opening files for schema inference."""
        if schema := self.notes().get("schema"):
            return self.spark.read.schema(StructType.fromJson(schema)).parquet(*paths)
        if not paths:
            raise MissingTable(f"No table has been written at {self.path}")
        return self.spark.read.parquet(*paths)


class SnapshotTable(VersionedFolder):
    """A table that supports full overwrites and appends. Overwritten versions are retained as snapshots."""

    def read(self) -> DataFrame:
        base = self._base()
        return self._read(
            [version for version in self.versions() if version_name(version) >= base]
        )

    def read_version(self, name: str) -> DataFrame:
        """Read only the rows written by the version ``name``."""
        return self._read([f"{self.path}/{name}"])

    def replace(
        self, rows: DataFrame, *, unless_empty: bool = False, **metadata: Any
    ) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written.

        With ``unless_empty``, empty input is treated as an upstream failure and an existing table is left unchanged.
        """
        return self._write(
            rows, keep_empty=not (unless_empty and self.exists()), **metadata
        )

    def extend(self, rows: DataFrame, **metadata: Any) -> int:
        """Append ``rows`` without reading or rewriting existing data, and return the number of rows written."""
        return self._write(rows, keep_empty=True, base=self._base(), **metadata)

    def upsert(self, rows: DataFrame, keys: list[str]) -> int:
        """Upsert ``rows``, replacing existing rows that match on ``keys`` and inserting the rest."""
        if self.exists():
            rows = rows.unionByName(self.read().join(rows, keys, "left_anti"))
        return self.replace(rows)

    def _base(self) -> str | None:
        """Return the name of the latest version that overwrote the table."""
        return self.notes().get("base") or self.last_name()


class DatedTable(SnapshotTable):
    """A snapshot table that also supports overwriting date partitions, each read from its latest version.

    A partition is stored in that version's folder, next to a marker that records its edition: an arbitrary
    token the writer uses to check whether the partition is up to date.
    """

    def read(self) -> DataFrame:
        return self.read_days(self._days()) if self.is_kept_by_day() else super().read()

    def is_kept_by_day(self) -> bool:
        """Return whether the latest version overwrote date partitions rather than the whole table."""
        return any(
            Location(self.spark, f"{version}/{DAY_MARKER}*").has_matches()
            for version in self.versions()[-1:]
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the existing date partitions for ``days`` without listing the files of other partitions."""
        partitions = self._days()
        paths = [
            f"{partitions[day][0]}/{DATE_PARTITION_COLUMN}={day}"
            for day in days
            if day in partitions
        ]
        return self._read(
            [path for path in paths if Location(self.spark, path).exists()]
        )

    def editions(self) -> dict[date, str]:
        return {day: edition for day, (_, edition) in self._days().items()}

    def replace_days(
        self, rows: DataFrame, date_column: Column, editions: Mapping[date, str]
    ) -> None:
        """Write ``rows`` partitioned by ``date_column``, overwriting each date in ``editions`` even if it gets no rows."""
        version = self.next_version()
        rows.withColumn(DATE_PARTITION_COLUMN, date_column).write.partitionBy(
            DATE_PARTITION_COLUMN
        ).parquet(version)
        for day, edition in editions.items():
            Location(self.spark, f"{version}/{DAY_MARKER}{day}_{edition}").create()
        self.commit(version, schema=rows.schema.jsonValue())

    def _days(self) -> dict[date, tuple[str, str]]:
        """Map each partition date to its latest committed version and its edition."""
        partitions, committed = {}, set(self.versions())
        for marker in Location(self.spark, f"{self.path}/*/{DAY_MARKER}*").matches():
            version, _, name = marker.rpartition(f"/{DAY_MARKER}")
            day, _, edition = name.partition("_")
            if version in committed:
                partitions[date.fromisoformat(day)] = version, edition
        return partitions


class AppendTable(VersionedFolder):
    """An append-only table, read as the union of all its versions."""

    def read(self) -> DataFrame:
        return self._read(self.versions())

    def added_since(self, name: str | None) -> DataFrame | None:
        """Return the rows appended after the version ``name``, or None if the table has no such version."""
        versions = self.versions()
        names = list(map(version_name, versions))
        return self._read(versions[names.index(name) + 1 :]) if name in names else None

    def row_count(self) -> int:
        """Return the row count, using commit metadata if available to avoid opening data files."""
        if "earlier" in (metadata := self.notes()):
            return metadata["earlier"] + metadata["written"]
        return self.read().count() if self.exists() else 0

    def append(self, rows: DataFrame, **metadata: Any) -> int:
        """Atomically append ``rows`` and return the number of rows written."""
        return self._write(
            rows, keep_empty=not self.exists(), earlier=self.row_count(), **metadata
        )
