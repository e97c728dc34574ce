"""Rebook decisions followed until they are carried out or overdue.

Decisions and attempts arrive as two streams, in any order. An outer join
keeps either side until the other one comes or the decision's time is over,
which the watermarks tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysense.functions.columns import normalized_decision
from staysense.session import state_by_cores
from staysense.streaming.quotes import arriving_files

COPIED = ("rebooking_eval_id", "booking_id", "new_supplier", "evaluation_date", "savings_inr")


def followed_decisions(evaluations: DataFrame, executions: DataFrame, days: int = 7, late_days: int = 2) -> DataFrame:
    """Each Rebook decision with every attempt that moved the booking in time, or with none once its time is over.

    A decision is in time from the start of its day until ``days`` days later.
    Rows may arrive up to ``late_days`` days after newer ones.
    """
    delay = f"{late_days} days"
    decided = evaluations.withColumn("decided_at", F.col("evaluation_date").cast("timestamp")).withWatermark("decided_at", delay)
    decided = decided.where(normalized_decision() == "Rebook").select(*COPIED, "decided_at")
    moved = executions.withWatermark("executed_at", delay).where("moved_flag = 1").select(F.col("rebooking_eval_id").alias("of"), "executed_at")
    in_time = (F.col("executed_at") >= F.col("decided_at")) & (F.col("executed_at") < F.col("decided_at") + F.expr(f"INTERVAL {days} DAYS"))
    return decided.join(moved, (F.col("rebooking_eval_id") == F.col("of")) & in_time, "left_outer").select(*COPIED, "executed_at")


def follow_decisions(spark: SparkSession, evaluations_dir: str, executions_dir: str, out_dir: str, progress_dir: str, days: int = 7, files_per_batch: int | None = 1) -> DataFrame:
    """Read everything that has arrived in the two folders, and return the decisions settled so far.

    Progress is kept in ``progress_dir``: a later call, or one after a stop,
    goes on where the last one ended. Returns one row per decision: 'executed'
    with the earliest attempt in time, or 'overdue'.
    """
    sides = [
        arriving_files(spark, table, folder, files_per_batch)
        for table, folder in (("rebooking_evaluations", evaluations_dir), ("rebooking_executions", executions_dir))
    ]
    found = followed_decisions(*sides, days=days)
    with state_by_cores(spark):
        query = found.writeStream.option("checkpointLocation", progress_dir).format("parquet").trigger(availableNow=True).start(out_dir)
    query.awaitTermination()
    settled = spark.read.schema(found.schema).parquet(out_dir).groupBy(*COPIED).agg(F.min("executed_at").alias("executed_at"))
    status = F.when(F.col("executed_at").isNull(), "overdue").otherwise("executed")
    return settled.select(*COPIED, status.alias("status"), "executed_at")
