"""Drift of model inputs against a plain version."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from staysense.plans import features, monitoring

DAY = dt.date(2026, 3, 31)


def plain_psi(earlier, recent):
    known = [v for v in earlier if v is not None]
    cuts = sorted(set(np.round(np.percentile(known, range(10, 100, 10)), 6))) if known else []

    def shares(values):
        bins = [None if v is None else sum(c < v for c in cuts) for v in values]
        return [max(bins.count(b) / len(bins), 0.0001) for b in [None, *range(len(cuts) + 1)]]

    return sum((r - b) * math.log(r / b) for b, r in zip(shares(earlier), shares(recent)))


def test_drift_of_all_models(spark, odd):
    got = {(r.model, r.feature): r for r in monitoring.model_input_drift(spark, odd).collect()}
    assert len(got) == 12 + 7 + 9
    rows = features.sellout_features(spark, odd).toPandas()
    latest = max(rows["date"])
    for name in ("occupancy_rate", "soldout_freq_30d", "city_tier_encoded"):
        values = [None if v is None or v != v else round(float(v), 6) for v in rows[name]]
        late = [d > latest - dt.timedelta(days=28) for d in rows["date"]]
        old, new = ([v for v, x in zip(values, late) if x == y] for y in (False, True))
        assert got["sellout", name].recent_rows == len(new)
        assert got["sellout", name].psi == pytest.approx(plain_psi(old, new), abs=1e-9)
