"""Helpers shared by the document operators: staged tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.session import new_run_dir

WHITESPACE = r"[\x20\x09-\x0D]"
"""ASCII white space; ``bytes.split()`` and ``bytes.strip()`` use the same six characters."""


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Cuts the lineage so that later steps do not repeat the work, survives the
    loss of an executor, and gives Spark the true size of the table when it
    chooses a join.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: str) -> Column:
    """The text as UTF-8 bytes, null as no bytes: Python tasks then need not decode it."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document falls into one fold of ``folds``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def map_batches(df: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """``mapInArrow`` with a function that yields a dict of column lists per output batch."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in make(batches):
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, type=TYPES[t]) for c, t in zip((columns[n] for n in names), kinds, strict=True)],
                names=names,
            )

    kinds = [f.split()[1] for f in schema.split(", ")]
    return df.mapInArrow(run, schema)


TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<smallint>": pa.list_(pa.int16()),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<binary>": pa.list_(pa.binary()),
}


class Index(dict):
    """Numbers keys from 0 in the order they are first asked for."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
