"""The combined table through time: which row a city-day had during which period.

A landed version of a file holds until the next version of that file lands, even
if that one is corrupt or has lost the day.  Of the files that hold values for a
city-day, the one landed last counts, as in the combined table.  So the landings of
a city-day, read in order, tell its row at every moment; nothing is computed anew
for each moment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airweave.columns import COMBINED, FEEDS, METRICS, POLLUTION_DAILY
from airweave.operators.pollution import day_summaries_of_versions
from airweave.operators.weather import weather_rows_of_versions

FILE = ["city", "file_name", "fetched_at"]
CITY_DAY = ["city_name", "time"]
OUTPUT_ROWS = 4096


def version_periods(raw: DataFrame) -> DataFrame:
    """``city, file_name, fetched_at`` of every landed version and ``replaced_at``, when the next one landed."""
    next_version = F.lead("fetched_at").over(Window.partitionBy("city", "file_name").orderBy("fetched_at"))
    return raw.select(*FILE).distinct().withColumn("replaced_at", next_version)


def _changes(rows: DataFrame, raw: DataFrame, feed: str, values: list[str], place: Column) -> DataFrame:
    """For each row that a file version gives a city-day: its values as it lands, nulls as it is replaced."""
    row = F.struct(*values)
    lands = F.struct(F.unix_micros("fetched_at").alias("moment"), F.lit(True).alias("lands"), row.alias(feed))
    goes = F.struct(F.unix_micros("replaced_at").alias("moment"), F.lit(False).alias("lands"), F.when(F.lit(False), row).alias(feed))
    return (
        rows.join(version_periods(raw), FILE)
        .select(F.col("city").alias("city_name"), "time", F.lit(feed).alias("feed"), "batch", place.alias("place"), F.inline(F.array(lands, goes)))
        .where("moment is not null")
    )


def _states(changes: Iterator[dict]) -> Iterator[dict]:
    """The values that count for a city-day after each moment at which they may have changed.

    Files are kept in the order of their landing, so the last one counts.  Only files
    that hold the day at that moment are in memory, however often they were fetched.
    """
    for (city_name, time), of_day in groupby(changes, itemgetter(*CITY_DAY)):
        held = {feed: {} for feed in FEEDS}
        for moment, together in groupby(of_day, itemgetter("moment")):
            for change in together:
                files = held[change["feed"]]
                files.pop(change["batch"], None)
                if change["lands"]:
                    files[change["batch"]] = change[change["feed"]]
            counting = {feed: next(reversed(files.values()), None) for feed, files in held.items()}
            yield {"city_name": city_name, "time": time, "moment": moment, **counting}


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema([first.schema.field(name) for name in [*CITY_DAY, "moment", *FEEDS]])
    states = _states(change for batch in chain([first], batches) for change in batch.to_pylist())
    while rows := list(islice(states, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def combined_history(pollution_raw: DataFrame, weather_raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Every row that the combined table has ever held, from ``valid_from`` until before ``valid_to``.

    ``valid_to`` is null for the rows of today's table.  A landing that leaves a row
    as it was starts no new period; a city-day without a row for a while has a gap.
    """
    listed = cities.select(F.col("slug").alias("city"), "population")
    summaries = day_summaries_of_versions(pollution_raw).join(listed, "city")
    weather = weather_rows_of_versions(weather_raw).where("time is not null").join(listed.drop("population"), "city", "left_semi")
    own = [c for c in POLLUTION_DAILY if c not in CITY_DAY]
    changes = _changes(summaries, pollution_raw, "pollution", own, F.lit(0)).unionByName(
        # Where a file lists a date twice, its first place counts.
        _changes(weather, weather_raw, "weather", METRICS, -F.col("pos")), allowMissingColumns=True
    )
    ordered = changes.repartition(*CITY_DAY).sortWithinPartitions(*CITY_DAY, "moment", "lands", "batch", "place")
    states = ordered.mapInArrow(_follow, ordered.select(*CITY_DAY, "moment", *FEEDS).schema)

    in_time = Window.partitionBy(*CITY_DAY).orderBy("moment")
    row = F.when(F.col("pollution").isNotNull() & F.col("weather").isNotNull(), F.struct("pollution.*", "weather.*"))
    periods = (
        states.select(*CITY_DAY, "moment", row.alias("row"))
        .withColumn("same", F.col("row").eqNullSafe(F.lag("row").over(in_time)))
        .where("not same")
        .withColumn("until", F.lead("moment").over(in_time))
        .where("row is not null")
    )
    valid = [F.timestamp_micros("moment").alias("valid_from"), F.timestamp_micros("until").alias("valid_to")]
    return periods.select(*CITY_DAY, "row.*", *valid).select(*COMBINED, "valid_from", "valid_to")
