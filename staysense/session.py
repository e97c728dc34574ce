"""Spark session settings and shared work folders.

Jobs that write (ledgers, models, reports, stream progress) write under the
shared folder the cluster names in ``spark.checkpoint.dir``; a job never
invents a machine-local folder. Tests set that folder themselves.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "staysense", **conf) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Without ``shuffle_partitions`` the cluster's own setting holds."""
    b = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on a single machine that names none gets one under its
    warehouse folder. On a cluster that folder may be local to each machine,
    so there the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staysense_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/staysense/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def state_by_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started inside spread their state over two parts per core at most.

    Every micro-batch loads and commits each part, however little it holds, so
    the many partitions that suit a large shuffle make each of them slow. A
    stream that goes on from saved progress keeps the parts it began with.
    """
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    The one-row side is a global aggregate, so it is broadcast and joined on
    a constant key; no row pairs are formed.
    """
    key = "__one"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)
