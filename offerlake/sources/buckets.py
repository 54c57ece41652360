"""A hash-bucketed table that rewrites only the buckets affected by a merge.

Each version stores a subset of buckets as ``bucket=<number>`` partitions, and its metadata lists the versions
that hold each bucket's data. Inserts append a file to their buckets. A bucket is rewritten when a row is deleted
or it has too many files. The whole table is rewritten only when it exceeds its total bucket capacity, in which
case the bucket count at least doubles.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.runtime import BUCKET_ROWS
from offerlake.sources.tables import VersionedFolder, version_name

FEWEST_BUCKETS = 16
FILES_PER_BUCKET = 8


class Bucket(NamedTuple):
    rows: int
    versions: list[str]


class BucketedTable(VersionedFolder):
    """A table with one row per ``key``, in buckets averaging at most ``spark.offerlake.bucketRows`` rows.

    The metadata also tracks row counts grouped by the ``tallied`` columns, which must have low cardinality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = "id",
        tallied: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.key = key
        self.tallied = list(tallied)

    def buckets(self) -> list[Bucket]:
        return [Bucket(*entry) for entry in self.notes().get("buckets", [])]

    def read(self) -> DataFrame:
        buckets = self.buckets()
        return self._read_buckets(buckets, range(len(buckets)))

    def written_since(self, name: str | None) -> DataFrame | None:
        """Return the rows inserted after version ``name``, plus any older rows compacted with them.

        Return None if that version does not exist or rows have been deleted since.
        """
        if name not in map(version_name, self.versions()) or name < self._last_loss():
            return None
        newer_buckets = [
            Bucket(0, [v for v in bucket.versions if v > name])
            for bucket in self.buckets()
        ]
        return self._read_buckets(newer_buckets, range(len(newer_buckets)))

    def tallies(self) -> Counter:
        """Return row counts grouped by the ``tallied`` columns.

        Counts come from the metadata; the table is scanned only if the last writer grouped by different columns.
        """
        metadata = self.notes()
        if metadata.get("tallied") == self.tallied:
            return Counter(
                {tuple(values): count for values, count in metadata["tallies"]}
            )
        return self._tallies_of(self.read()) if metadata else Counter()

    def merge(self, rows: DataFrame, deletes_df: DataFrame, **metadata: Any) -> None:
        """Atomically delete the rows whose keys are in ``deletes_df``, then insert ``rows``.

        Every deleted key must exist in the table. An inserted key must not exist unless it is also being deleted.
        """
        buckets, deletes_df = self.buckets(), deletes_df.select(self.key)
        bucket_count = len(buckets) or FEWEST_BUCKETS
        insert_counts, delete_counts = self._changes(rows, deletes_df, bucket_count)
        total_rows = (
            sum(bucket.rows for bucket in buckets)
            + insert_counts.total()
            - delete_counts.total()
        )
        target_count = bucket_count
        while total_rows > target_count * BUCKET_ROWS.get(self.spark):
            target_count *= 2

        rewrite_ids = [
            i
            for i, bucket in enumerate(buckets)
            if target_count > bucket_count
            or delete_counts[i]
            or (insert_counts[i] and len(bucket.versions) >= FILES_PER_BUCKET)
        ]
        group_counts = self.tallies()
        if rewrite_ids:
            existing_df = self._read_buckets(buckets, rewrite_ids)
            rows = rows.unionByName(existing_df.join(deletes_df, self.key, "left_anti"))
            group_counts -= self._tallies_of(existing_df)
        for i in rewrite_ids:
            insert_counts[i] += buckets[i].rows - delete_counts[i]
            buckets[i] = Bucket(0, [])
        if target_count > bucket_count:
            insert_counts, _ = self._changes(rows, deletes_df.limit(0), target_count)
        buckets += [Bucket(0, [])] * (target_count - len(buckets))

        version = self.next_version()
        bucketed_df = rows.withColumn("bucket", self._bucket(target_count))
        bucketed_df.repartition(
            max(len(+insert_counts), 1), "bucket"
        ).write.partitionBy("bucket").parquet(version)
        for i, num_inserted in (+insert_counts).items():
            buckets[i] = Bucket(
                buckets[i].rows + num_inserted,
                [*buckets[i].versions, version_name(version)],
            )
        group_counts += self._tallies_of(
            self.spark.read.schema(rows.schema).parquet(version)
        )
        stats = {"tallied": self.tallied, "tallies": list(group_counts.items())}
        last_delete = version_name(version) if delete_counts else self._last_loss()
        self.commit(
            version,
            schema=rows.schema.jsonValue(),
            buckets=buckets,
            last_loss=last_delete,
            **stats,
            **metadata,
        )

    def _last_loss(self) -> str:
        """Return the name of the latest version that may have deleted rows, or an empty string if none did."""
        return self.notes().get("last_loss", self.last_name() or "")

    def _tallies_of(self, rows: DataFrame) -> Counter:
        groups = rows.groupBy(*self.tallied).count().collect() if self.tallied else []
        return Counter({tuple(values): count for *values, count in groups})

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count))

    def _changes(
        self, inserts_df: DataFrame, deletes_df: DataFrame, count: int
    ) -> tuple[Counter, Counter]:
        """Return the insert and delete counts per bucket, given ``count`` buckets."""
        keys_df = inserts_df.select(self.key, F.lit(True).alias("is_added")).union(
            deletes_df.select(self.key, F.lit(False))
        )
        insert_counts = Counter()
        delete_counts = Counter()
        for bucket_id, is_insert, row_count in (
            keys_df.groupBy(self._bucket(count), "is_added").count().collect()
        ):
            (insert_counts if is_insert else delete_counts)[bucket_id] = row_count
        return insert_counts, delete_counts

    def _read_buckets(
        self, buckets: list[Bucket], bucket_ids: Iterable[int]
    ) -> DataFrame:
        return self._read(
            [
                f"{self.path}/{version}/bucket={i}"
                for i in bucket_ids
                for version in buckets[i].versions
            ]
        )
