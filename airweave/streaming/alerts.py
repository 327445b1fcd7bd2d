"""Streaming poor-air alerts over the clean hourly series.

A newer version of a pollution file replaces the readings of the older one, and
the hours of every changed city-day are decided again from all readings in force.
So an alert raised by a superseded version disappears, and a late file still
raises its alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airweave.columns import RAW
from airweave.operators.hourly import distinct_hourly_readings
from airweave.operators.pollution import newest_readings
from airweave.streaming.state import CityDays, FileRows, all_changed

ALERT_COLUMNS = ["city_name", "timestamp", "aqi", "pm2_5", "batch", "fetched_at"]


def is_alert(aqi_level: int = 5, pm2_5_limit: float = 75.0) -> F.Column:
    return (F.col("aqi") == aqi_level) | (F.col("pm2_5") > pm2_5_limit)


def poor_air_alerts(hourly: DataFrame) -> DataFrame:
    """The alert rows of a clean hourly series."""
    return hourly.where(is_alert()).select(*ALERT_COLUMNS)


def _by_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("time", F.to_date("timestamp"))


class PoorAirAlerts:
    def __init__(self, spark: SparkSession, state_root: str):
        self.spark, root = spark, state_root.rstrip("/")
        self.readings = FileRows(spark, f"{root}/readings", lambda raw: _by_day(newest_readings(raw)))
        self.table = CityDays(spark, f"{root}/alerts", self._decide(spark.createDataFrame([], self.readings.schema)).schema)

    @staticmethod
    def _decide(readings: DataFrame) -> DataFrame:
        return _by_day(poor_air_alerts(distinct_hourly_readings(readings)))

    def alerts(self) -> DataFrame:
        return self.table.read().select(*ALERT_COLUMNS)

    def process(self, batch: DataFrame, micro_batch: int) -> None:
        """``foreachBatch`` handler: merges one micro-batch."""
        raw = batch.where(F.col("feed") == "pollution").select(*RAW)
        changed, days = all_changed([self.readings.add(raw, micro_batch)])
        self.table.replace(changed, self._decide(self.readings.of(changed, days)), days)
        changed.unpersist()

    def run(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(availableNow=True).start()
