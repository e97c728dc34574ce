"""Reading the hotel tables by logical name.

A ``Catalog`` maps the twelve logical table names to lazily read DataFrames
with declared schemas. Reading checks the required columns, casts declared
columns with ``try_cast`` (a bad date becomes null instead of failing the
job), turns NaN into null and passes extra columns through. Nothing is read
until an action runs, and Parquet predicate pushdown and column pruning apply
to every read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysense.sources.schemas import ALL_TABLES, OPTIONAL_DEFAULTS, TABLES


class MissingColumnsError(ValueError):
    """A table lacks columns the jobs require."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Give a raw DataFrame the declared schema of table ``name``."""
    spec = TABLES[name]
    present = set(df.columns)
    missing = [c for c in spec.required if c not in present]
    if missing:
        raise MissingColumnsError(f"table {name} lacks required columns {missing}")
    fields = dict(spec.columns)
    out = []
    for c in df.columns:
        if c in fields:
            want = fields[c]
            x = F.col(c)
            if df.schema[c].dataType != want:
                x = x.try_cast(want)
            if isinstance(want, T.DoubleType):
                x = F.nanvl(x, F.lit(None).cast("double"))
            out.append(x.alias(c))
        else:
            out.append(F.col(c))
    for c, t in spec.columns:
        if c not in present:
            default = OPTIONAL_DEFAULTS.get((name, c))
            out.append(F.lit(default).cast(t).alias(c))
    return df.select(*out)


class Catalog:
    """The hotel tables of one data folder, read lazily by logical name."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(f"unknown table {name!r}")
        if name not in self._cache:
            raw = self.spark.read.format(self.fmt).load(self.path(name))
            self._cache[name] = conform(raw, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def version(self, names) -> str:
        """A digest of the files behind some tables; it changes when one is added, removed or rewritten."""
        total = 0
        for name in names:
            # Reads no column: only the files' names, sizes and times.
            files = self.spark.read.format(self.fmt).load(self.path(name)).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
            total += files.distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0] or 0
        return f"{int(total):x}"

    def register_views(self, names=ALL_TABLES) -> None:
        """Register every table as a temporary view under its logical name."""
        for n in names:
            self.table(n).createOrReplaceTempView(n)

    def before(self, day: dt.date) -> Catalog:
        """The same tables as they stood when ``day`` began: daily rows and city
        signals of earlier dates, and quotes both dated and scraped earlier."""
        then = Catalog(self.spark, self.data_dir, self.fmt)
        for name in ("property_daily", "city_demand_signals"):
            then._cache[name] = self[name].where(F.col("date") < F.lit(day))
        quoted = (F.col("snapshot_date") < F.lit(day)) & (F.col("captured_at") < F.lit(day).cast("timestamp"))
        then._cache["rate_snapshots"] = self["rate_snapshots"].where(quoted)
        return then


def catalog_summary(catalog: Catalog, names=ALL_TABLES) -> DataFrame:
    """Row and column counts of every table.

    Each table is read with its declared schema (which fails on a missing
    required column) and registered as a view; the counts are one
    aggregate per table, unioned into one result.
    """
    catalog.register_views(names)
    parts = [
        catalog.table(n)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(n).alias("table_name"),
            F.col("row_count"),
            F.lit(len(catalog.table(n).columns)).cast("int").alias("column_count"),
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
