"""A Parquet table that supports upserts by key, for incrementally updated results."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from actigrade.sources import files

BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. `buckets` holds each hash bucket's active directory, or None if it is empty."""

    buckets: list[str | None] = field(default_factory=list)
    deliveries: list[str] = field(default_factory=list)
    schema: dict | None = None


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, hash-bucketed by key and read with a plain scan.

    Upserts are copy-on-write: only the affected buckets are merged into new directories, then a small manifest listing
    the active directories is committed. An interrupted write therefore leaves the previous version readable. The first
    upsert fixes the number of `buckets`, which defaults to the session's shuffle partition count. The table assumes a
    single writer.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._manifest().buckets)

    def deliveries(self) -> list[str]:
        """Return the delivery names recorded by previous upserts, oldest first."""
        return self._manifest().deliveries

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        manifest = self._manifest()
        if not manifest.buckets:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return self._scan(manifest.buckets, StructType.fromJson(manifest.schema))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], delivery: str | None = None
    ) -> None:
        """Upsert `df`, which must be unique on `keys`, and record the `delivery` name in the same commit."""
        current_manifest = self._manifest()
        part_dir = f"parts/{uuid.uuid4().hex}"
        bucket_dirs = current_manifest.buckets or [None] * (
            self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        bucket_expr = pmod(F.hash(*keys), lit(len(bucket_dirs)))
        updates_df = df.withColumn(BUCKET_COLUMN, bucket_expr).persist()
        try:
            affected_buckets = {
                bucket_id
                for (bucket_id,) in updates_df.select(BUCKET_COLUMN)
                .distinct()
                .collect()
            }
            existing_df = self._scan(
                (bucket_dirs[bucket_id] for bucket_id in affected_buckets), df.schema
            ).withColumn(BUCKET_COLUMN, bucket_expr)
            merged_df = existing_df.join(
                updates_df,
                [existing_df[key].eqNullSafe(updates_df[key]) for key in keys],
                "left_anti",
            ).union(updates_df)
            merged_df.hint("rebalance", BUCKET_COLUMN).write.partitionBy(
                BUCKET_COLUMN
            ).parquet(f"{self.path}/{part_dir}")
        finally:
            updates_df.unpersist()
        bucket_dirs = [
            (
                f"{part_dir}/{BUCKET_COLUMN}={bucket_id}"
                if bucket_id in affected_buckets
                else old_dir
            )
            for bucket_id, old_dir in enumerate(bucket_dirs)
        ]
        deliveries = (
            current_manifest.deliveries
            if delivery is None
            else [*current_manifest.deliveries, delivery]
        )
        new_manifest = _Manifest(bucket_dirs, deliveries, df.schema.jsonValue())
        files.write_json(
            self.spark,
            self._manifest_path(self._last_version() + 1),
            asdict(new_manifest),
        )

    def _scan(self, bucket_dirs: Iterable[str | None], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{bucket_dir}" for bucket_dir in bucket_dirs if bucket_dir)
        )

    def _last_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the ever-growing manifest directory.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _manifest(self) -> _Manifest:
        for version in range(self._last_version(), 0, -1):
            document = files.read_json(self.spark, self._manifest_path(version))
            if document is not None:
                return _Manifest(**document)
        return _Manifest()
