"""Occupancy features kept current from a stream of daily reports.

Every hotel's last 30 days are the stream's state. A new day's features need
nothing else, so a hotel's history is never read again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staysense.operators.cleaning import fill_medians
from staysense.operators.features import occupancy_rates
from staysense.session import state_by_cores
from staysense.streaming.quotes import arriving_files

KEPT_DAYS = 30
MEASURES = ("occupancy_rate", "conversion_rate", "booking_velocity", "rooms_sold", "sold_out_flag")
MEANS = {"occupancy_rate": (7, 14), "booking_velocity": (7,), "conversion_rate": (7,)}
LAGS = {"occupancy_rate": (7, 14), "rooms_sold": (7, 14, 30)}
FEATURES = (
    ["occupancy_rate", "conversion_rate", "booking_velocity"]
    + [f"{c}_rolling_{n}" for c, days in MEANS.items() for n in days]
    + [f"{c}_lag_{n}" for c, days in LAGS.items() for n in days]
)
OUTPUT = "property_id string, date date, " + ", ".join(f"{c} double" for c in FEATURES) + ", soldout_freq_30d bigint"
STATE = "last date, " + ", ".join(f"{c} array<double>" for c in MEASURES)


def add_days(key: tuple, reports: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The features of a hotel's new days. A day that is not after the last one known is a copy."""
    last, *past = state.get if state.exists else (None, *([] for _ in MEASURES))
    new = pd.concat(reports).drop_duplicates("date").sort_values("date")
    new = new[new["date"] > last] if last else new
    if new.empty:
        return
    known = len(past[0])
    series = {c: np.concatenate([before, new[c].to_numpy(float)]) for c, before in zip(MEASURES, past)}
    rows = range(known, known + len(new))
    out = {"property_id": key[0], "date": new["date"].to_numpy()}
    out |= {c: series[c][known:] for c in FEATURES[:3]}
    out |= {f"{c}_rolling_{n}": [series[c][max(0, i - n + 1) : i + 1].mean() for i in rows] for c, days in MEANS.items() for n in days}
    out |= {f"{c}_lag_{n}": [series[c][i - n] if i >= n else None for i in rows] for c, days in LAGS.items() for n in days}
    out["soldout_freq_30d"] = [int(np.nansum(series["sold_out_flag"][max(0, i - KEPT_DAYS + 1) : i + 1])) for i in rows]
    state.update((new["date"].iloc[-1], *(s[-KEPT_DAYS:].tolist() for s in series.values())))
    yield pd.DataFrame(out)


def occupancy_stream(reports: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """One row of features per hotel and day from a stream of ``property_daily`` rows in date order.

    Null requests and rooms sold take ``fills``, which must be known before
    the stream starts. Repeated reports change nothing, however late.
    """
    measured = occupancy_rates(fill_medians(reports, fills, ["booking_requests", "rooms_sold"]))
    return measured.select("property_id", "date", *MEASURES).groupBy("property_id").applyInPandasWithState(add_days, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)


def keep_features(spark: SparkSession, landing_dir: str, out_dir: str, progress_dir: str, fills: Mapping[str, float], files_per_batch: int | None = 1) -> DataFrame:
    """Read all daily reports that have arrived in a folder, add their features to a table, and return it.

    Progress is kept in ``progress_dir``: a later call, or one after a stop,
    goes on where the last one ended.
    """
    arrived = arriving_files(spark, "property_daily", landing_dir, files_per_batch)
    written = occupancy_stream(arrived, fills).writeStream.option("checkpointLocation", progress_dir).format("parquet").trigger(availableNow=True)
    with state_by_cores(spark):
        query = written.start(out_dir)
    query.awaitTermination()
    return spark.read.schema(OUTPUT).parquet(out_dir)
