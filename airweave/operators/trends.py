"""Long-term trends of fine particles, with and without the part that the weather explains."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEATHER = ["temperature_2m_mean", "precipitation_sum", "windgusts_10m_max", "shortwave_radiation_sum"]
DAYS_A_YEAR = 365.25


def slope(target: np.ndarray, columns: np.ndarray) -> float | None:
    """The coefficient of the first of ``columns`` in the least-squares fit of
    ``target`` on them and a constant; None if the best fit is not unique.

    Columns are centred and brought to length 1 first, so their units don't matter.
    """
    centred = columns - columns[0]
    centred = centred - centred.mean(axis=0)
    length = np.linalg.norm(centred, axis=0)
    if len(target) <= columns.shape[1] or not length.all():
        return None
    fit, _, rank, _ = np.linalg.lstsq(centred / length, target - target.mean(), rcond=1e-10)
    return float(fit[0] / length[0]) if rank == columns.shape[1] else None


def _city_trends(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("year")
    level, columns = rows["pm2_5"].to_numpy(), rows[["year", *WEATHER]].to_numpy()
    found = {"city_name": rows["city_name"].iloc[0], "days": len(rows)}
    return pd.DataFrame([found | {"raw_trend": slope(level, columns[:, :1]), "adjusted_trend": slope(level, columns)}])


def weather_adjusted_trend(combined: DataFrame) -> DataFrame:
    """Yearly change of PM2.5 per city, as measured and at equal weather.

    Days with a missing value or a negative level are left out.  A group is one
    city's days, at most one row per calendar day, so it fits a task at any scale.
    """
    known = combined.where("pm2_5 >= 0").dropna(subset=["pm2_5", *WEATHER])
    year = (F.datediff("time", F.lit("2000-01-01").cast("date")) / DAYS_A_YEAR).alias("year")
    days = known.select("city_name", year, "pm2_5", *WEATHER)
    return days.groupBy("city_name").applyInPandas(_city_trends, "city_name string, days long, raw_trend double, adjusted_trend double")
