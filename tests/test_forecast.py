"""Speed forecasts on speeds that the tests invent, and on the small tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from odflow.operators.forecast import congestion_forecast
from odflow.plans import jobs
from odflow.sqlref import reference_sql
from tests.conftest import data_root
from tests.oracle import assert_same

HOURS = pd.date_range("2026-01-01", periods=3 * 168, freq="h")


def _pings(spark, speeds):
    """``speeds`` maps a sensor to a function of the hour's time; ten pings an hour."""
    rows = [(s, str(h + pd.Timedelta(minutes=5 * i)), float(f(h))) for s, f in speeds.items() for h in HOURS for i in range(10)]
    frame = pd.DataFrame(rows, columns=["sensor_id", "ts", "speed"])
    return spark.createDataFrame(frame).selectExpr("sensor_id", "CAST(ts AS TIMESTAMP_NTZ) AS ts", "speed")


def test_weekly_pattern_is_forecast_and_noise_is_not(spark):
    rng = np.random.default_rng(2)
    pattern = lambda h: 20 + 60 * ((h.hour + 5 * h.weekday()) % 7 > 3) + h.hour
    pings = _pings(spark, {"steady": pattern, "flat": lambda h: 50, "noisy": lambda h: rng.normal(60, 15)}).checkpoint()
    found = congestion_forecast(pings).toPandas()
    assert found.groupby("sensor_id").size().to_dict() == {"steady": 168, "flat": 168, "noisy": 168}
    of = {s: g for s, g in found.groupby("sensor_id")}
    assert np.allclose(of["steady"].forecast_speed, [pattern(h) for h in of["steady"].hour_start])
    assert np.allclose(of["flat"].forecast_speed, 50)

    later = congestion_forecast(pings.selectExpr("sensor_id", "ts", "if(ts >= '2026-01-15', 1.0, speed) AS speed")).toPandas()
    both = found.merge(later, on=["sensor_id", "hour_start"])
    assert np.allclose(both.forecast_speed_x, both.forecast_speed_y) and (both.mean_speed_y == 1).all()
    assert congestion_forecast(pings.limit(0)).count() == 0


def test_no_worse_than_the_earlier_mean(spark, sf_small):
    found = jobs.congestion_forecast_job(spark, sf_small).toPandas()
    pings = pd.read_parquet(os.path.join(sf_small, "pings.parquet"), columns=["sensor_id", "ts", "speed"]).dropna()
    week = (pings.ts - pd.Timestamp("2026-01-01")).dt.days // 7
    usual = pings[week < week.max()].groupby("sensor_id").speed.mean()
    assert len(found) > 0
    assert (found.forecast_speed - found.mean_speed).abs().mean() <= 1.05 * (found.sensor_id.map(usual) - found.mean_speed).abs().mean()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_equals_reference_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same(jobs.congestion_forecast_job(spark, path), path, reference_sql("congestion_forecast"))
