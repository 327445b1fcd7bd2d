"""Reports over the daily tables and the combined table.

Every report is a grouped aggregation or a window over one city's rows, so each
shuffles on ``city_name`` (or on the day) and combines map-side where it can.
Windows partitioned by city keep one city's days in one task: a city has at most
one row per day, so a partition holds at most a few thousand rows even for the
busiest city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _mean(c: str) -> F.Column:
    return F.avg(c).alias(c)


def monthly_city_means(daily: DataFrame) -> DataFrame:
    return daily.groupBy(
        "city_name", F.year("time").alias("year"), F.month("time").alias("month")
    ).agg(F.count(F.lit(1)).alias("days"), *[_mean(c) for c in ["pm2_5", "pm10", "no2", "o3"]])


def season_of(month: F.Column) -> F.Column:
    """Meteorological season of a month number."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("winter"))
        .when(month.between(3, 5), F.lit("spring"))
        .when(month.between(6, 8), F.lit("summer"))
        .otherwise(F.lit("autumn"))
    )


def seasonal_means(daily: DataFrame) -> DataFrame:
    return daily.groupBy("city_name", season_of(F.month("time")).alias("season")).agg(
        F.count(F.lit(1)).alias("days"), *[_mean(c) for c in ["pm2_5", "o3", "no2"]]
    )


def yearly_change(daily: DataFrame) -> DataFrame:
    yearly = (
        daily.where(F.col("pm2_5").isNotNull())
        .groupBy("city_name", F.year("time").alias("year"))
        .agg(F.avg("pm2_5").alias("mean_pm2_5"))
    )
    before = Window.partitionBy("city_name").orderBy("year").rangeBetween(-1, -1)
    return yearly.withColumn("prev_mean", F.first("mean_pm2_5").over(before)).select(
        "city_name", "year", "mean_pm2_5", "prev_mean", (F.col("mean_pm2_5") - F.col("prev_mean")).alias("change")
    )


def aqi_day_counts(daily: DataFrame) -> DataFrame:
    counts = daily.groupBy("city_name", "aqi_mode").agg(F.count(F.lit(1)).alias("days"))
    total = F.sum("days").over(Window.partitionBy("city_name"))
    return counts.select("city_name", "aqi_mode", "days", (F.col("days") / total).alias("share"))


def pm_rollup(daily: DataFrame) -> DataFrame:
    """ROLLUP over city, year and month; ``grouping_id`` names each level."""
    rolled = daily.rollup("city_name", F.year("time").alias("year"), F.month("time").alias("month")).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("days"),
        F.avg("pm10").alias("pm10"),
        F.max("pm10").alias("max_pm10"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("month"))
        .when(F.col("gid") == 1, F.lit("year"))
        .when(F.col("gid") == 3, F.lit("city"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "city_name", "year", "month", "days", "pm10", "max_pm10")


def city_pm25_top(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest mean daily pm2_5 (a top-k report).

    The per-city means are one row per city; the final ordering runs over
    those rows only.
    """
    means = (
        daily.where(F.col("pm2_5").isNotNull())
        .groupBy("city_name")
        .agg(F.avg("pm2_5").alias("mean_pm2_5"), F.count(F.lit(1)).alias("days"))
    )
    top = means.orderBy(F.col("mean_pm2_5").desc(), F.col("city_name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("mean_pm2_5").desc(), F.col("city_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "city_name", "mean_pm2_5", "days")


def rolling_pm25_7day(daily: DataFrame) -> DataFrame:
    """Trailing mean over the calendar range [time - 6 days, time]."""
    day = F.unix_date("time")
    w = Window.partitionBy("city_name").orderBy(day).rangeBetween(-6, 0)
    n = F.count("pm2_5").over(w)
    return daily.select(
        "city_name",
        "time",
        F.avg("pm2_5").over(w).alias("pm2_5_7d"),
        n.cast("int").alias("n_days"),
    )


def poor_air_streaks(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive days with aqi_mode 4 or 5 per city.

    Consecutive poor days share ``unix_date(time) - row_number()`` (gaps and
    islands), so runs are found with one window and one aggregation.
    """
    poor = daily.where(F.col("aqi_mode").isin(4, 5)).select("city_name", "time")
    seq = F.row_number().over(Window.partitionBy("city_name").orderBy("time"))
    runs = (
        poor.withColumn("grp", F.unix_date("time") - seq)
        .groupBy("city_name", "grp")
        .agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("start"), F.max("time").alias("end"))
    )
    best = runs.groupBy("city_name").agg(
        F.max(F.struct(F.col("n"), (-F.unix_date("start")).alias("neg"), "start", "end")).alias("b")
    )
    cities = daily.select("city_name").distinct()
    return cities.join(best, "city_name", "left").select(
        "city_name",
        F.coalesce(F.col("b.n"), F.lit(0)).cast("int").alias("longest"),
        F.col("b.start").alias("start"),
        F.col("b.end").alias("end"),
    )


def pm25_exceedance_days(daily: DataFrame, limit: float = 15.0) -> DataFrame:
    measured = F.count("pm2_5")
    over = F.count(F.when(F.col("pm2_5") > F.lit(limit), F.lit(1)))
    return (
        daily.groupBy("city_name", F.year("time").alias("year"))
        .agg(measured.alias("measured"), over.alias("over"))
        .withColumn("share", F.when(F.col("measured") > 0, F.col("over") / F.col("measured")))
    )


def population_weighted_pm25(daily: DataFrame) -> DataFrame:
    rows = daily.where(F.col("pm2_5").isNotNull() & (F.col("population") > 0))
    return rows.groupBy("time").agg(
        (F.sum(F.col("population") * F.col("pm2_5")) / F.sum("population")).alias("weighted_pm2_5"),
        F.count(F.lit(1)).alias("cities"),
        F.sum("population").alias("people"),
    )


def anomaly_days(daily: DataFrame) -> DataFrame:
    rows = daily.where(F.col("pm2_5").isNotNull()).select("city_name", "time", "pm2_5")
    stats = rows.groupBy("city_name").agg(F.avg("pm2_5").alias("mu"), F.stddev_pop("pm2_5").alias("sigma"))
    return (
        rows.join(stats, "city_name")
        .where((F.col("sigma") > 0) & (F.col("pm2_5") > F.col("mu") + F.lit(3.0) * F.col("sigma")))
        .select("city_name", "time", "pm2_5", "mu", "sigma", ((F.col("pm2_5") - F.col("mu")) / F.col("sigma")).alias("z"))
    )


def aqi_transitions(daily: DataFrame) -> DataFrame:
    """Pairs each day with the next calendar day in a window, so the daily table is computed once."""
    rated = daily.where(F.col("aqi_mode").isNotNull()).select("city_name", "time", "aqi_mode")
    next_day = Window.partitionBy("city_name").orderBy(F.unix_date("time")).rangeBetween(1, 1)
    return (
        rated.withColumn("to_aqi", F.first("aqi_mode").over(next_day))
        .where("to_aqi is not null")
        .groupBy("city_name", F.col("aqi_mode").alias("from_aqi"), "to_aqi")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def worst_days_per_city(daily: DataFrame, k: int = 3) -> DataFrame:
    w = Window.partitionBy("city_name").orderBy(F.col("pm2_5").desc(), F.col("time").asc())
    return (
        daily.where(F.col("pm2_5").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("city_name", "rank", "time", "pm2_5", "aqi_mode")
    )


def daily_city_rank(daily: DataFrame) -> DataFrame:
    """Rank of each city among the day's cities; one day's rows share a window."""
    rows = daily.where(F.col("pm2_5").isNotNull())
    w = Window.partitionBy("time")
    return rows.select(
        "city_name",
        "time",
        F.rank().over(w.orderBy(F.col("pm2_5").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(w).alias("cities"),
    )


def gap_filled_pm25(daily: DataFrame) -> DataFrame:
    """Daily pm2_5 per city from its first to its last measured day, with
    missing days filled by linear interpolation.

    Each measured day is paired with the next measured day of the same city
    (a window lead), and the days between them are generated from that pair,
    so no city's full day range is ever gathered in one place.
    """
    measured = daily.where(F.col("pm2_5").isNotNull()).select("city_name", "time", "pm2_5")
    w = Window.partitionBy("city_name").orderBy("time")
    pairs = measured.select(
        "city_name",
        F.col("time").alias("da"),
        F.col("pm2_5").alias("a"),
        F.lead("time").over(w).alias("db"),
        F.lead("pm2_5").over(w).alias("b"),
    )
    # The span of each pair: its own day plus the unmeasured days before the next.
    last = F.coalesce(F.date_sub("db", 1), F.col("da"))
    days = pairs.select("city_name", "da", "a", "db", "b", F.explode(F.sequence("da", last)).alias("day"))
    frac = (F.unix_date("day") - F.unix_date("da")) / (F.unix_date("db") - F.unix_date("da"))
    filled = F.col("day") != F.col("da")
    return days.select(
        "city_name",
        "day",
        F.when(filled, F.col("a") + (F.col("b") - F.col("a")) * frac).otherwise(F.col("a")).alias("pm2_5"),
        filled.alias("filled"),
    )


def weather_monthly_climate(weather: DataFrame) -> DataFrame:
    return weather.groupBy("city_name", F.year("time").alias("year"), F.month("time").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("temperature_2m_mean").alias("mean_temp"),
        F.min("temperature_2m_min").alias("min_temp"),
        F.max("temperature_2m_max").alias("max_temp"),
        F.sum("precipitation_sum").alias("precipitation"),
        F.count(F.when(F.col("snowfall_sum") > 0, F.lit(1))).alias("snow_days"),
    )


def _pearson(x: str, y: str) -> tuple[F.Column, F.Column]:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    n = F.count(F.when(both, F.lit(1)))
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    r = F.corr(xs, ys)
    valid = (n >= 3) & (F.var_pop(xs) > 0) & (F.var_pop(ys) > 0)
    return n, F.when(valid, r)


def weather_pollution_correlation(combined: DataFrame) -> DataFrame:
    n_wind, r_wind = _pearson("pm2_5", "windgusts_10m_max")
    n_rain, r_rain = _pearson("pm2_5", "precipitation_sum")
    return combined.groupBy("city_name").agg(
        n_wind.alias("n_wind"), r_wind.alias("r_wind"), n_rain.alias("n_rain"), r_rain.alias("r_rain")
    )


def wet_dry_pm10(combined: DataFrame) -> DataFrame:
    rows = combined.where(F.col("pm10").isNotNull() & F.col("precipitation_sum").isNotNull())
    return rows.groupBy("city_name", (F.col("precipitation_sum") > 0).alias("wet")).agg(
        F.count(F.lit(1)).alias("days"), F.avg("pm10").alias("mean_pm10")
    )


def ordered_city_days(combined: DataFrame) -> DataFrame:
    w = Window.partitionBy("city_name").orderBy("time")
    return combined.select("city_name", "time", F.row_number().over(w).cast("int").alias("seq"))

