"""A keyed table of which a change rewrites only the parts it touches.

Rows lie in buckets by a hash of their key. Each run writes new files for the
buckets whose content changed and then lists them in a manifest, in one write.
Readers take every bucket's newest listed files: they see all of a run or
nothing of it, and a run that stopped part-way is passed over. Older files
stay, so the table can be read as of an earlier run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.operators.integrity import upsert_columns

LISTED = "bucket int, path string, digest string, saved_at timestamp"


class BucketTable:
    """``buckets`` is fixed when the table is first written; choose it so that one bucket suits one task."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 64):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), list(keys), buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def listed(self) -> DataFrame:
        """The newest listed files and digest of each bucket."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifest")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], LISTED)
        runs = self.spark.read.schema(LISTED).parquet(f"{self.root}/manifest")
        return runs.groupBy("bucket").agg(F.max_by(F.struct("path", "digest"), "saved_at").alias("of")).select("bucket", "of.*")

    def read(self, only: Sequence[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets."""
        current = [r.path for r in self.listed().collect() if r.path and (only is None or r.bucket in only)]
        schema = self.spark.read.parquet(f"{self.root}/schema").schema
        return self.spark.read.schema(schema).parquet(*current) if current else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, only: Sequence[int] | None = None) -> list[int]:
        """Make ``rows`` the table's content, or that of some buckets; returns the buckets rewritten.

        A bucket's digest adds up the hashes of its rows, so unchanged buckets
        are found without reading them. Rows are written once before that, so
        they may come from the table itself.
        """
        run = f"{self.root}/runs/{uuid.uuid4().hex[:12]}"
        placed = rows.withColumn("bucket", self.bucket())
        digest = F.concat_ws(":", F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")), F.sum(F.hash(*rows.columns).cast("bigint")))
        found = {r.bucket: r.digest for r in placed.groupBy("bucket").agg(digest.alias("digest")).collect()}
        stored = {r.bucket: r.digest for r in self.listed().collect()}
        asked = range(self.buckets) if only is None else only
        changed = sorted(b for b in asked if found.get(b) != stored.get(b))
        if not stored:
            rows.limit(0).write.mode("ignore").parquet(f"{self.root}/schema")
        if changed:
            placed.where(F.col("bucket").isin(changed)).repartition("bucket").write.partitionBy("bucket").parquet(run)
            paths = [(b, f"{run}/bucket={b}" if b in found else None, found.get(b)) for b in changed]
            listing = self.spark.createDataFrame(paths, "bucket int, path string, digest string").withColumn("saved_at", F.current_timestamp())
            listing.coalesce(1).write.mode("append").parquet(f"{self.root}/manifest")
        return changed

    def upsert(self, rows: DataFrame) -> list[int]:
        """Merge ``rows`` (one per key) by key: the columns they have are updated, new keys are added.

        Only the buckets of their keys are read, and only those that change
        are written. Returns the buckets rewritten.
        """
        touched = [r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect()]
        return self.replace(upsert_columns(self.read(touched), rows, self.keys), touched)
