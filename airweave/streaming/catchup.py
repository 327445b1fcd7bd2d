"""Streaming catch-up of the combined city-day table.

Each micro-batch of landed rows adds its pollution summaries and weather rows to
the state of its feed.  The city-days that changed are then combined again from
all files in force, so a city-day whose two feeds land in different batches is
joined when the second feed arrives, and a late file is merged like any other.
Files whose body is not JSON are listed in a reject table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airweave.columns import COMBINED, RAW
from airweave.operators.combine import combine
from airweave.operators.pollution import file_day_groups, newest_group_per_day
from airweave.operators.quality import corrupt_payloads
from airweave.operators.raw import numbered
from airweave.operators.weather import listed_weather_rows, newest_row_per_day
from airweave.streaming.state import CityDays, FileRows, all_changed, kept


class CombinedCatchUp:
    """Keeps a combined table up to date from a stream of landed raw rows."""

    def __init__(self, spark: SparkSession, cities: DataFrame, state_root: str):
        self.spark, self.root = spark, state_root.rstrip("/")
        self.pollution = FileRows(spark, f"{self.root}/pollution", lambda raw: file_day_groups(raw, cities))
        self.weather = FileRows(spark, f"{self.root}/weather", lambda raw: listed_weather_rows(raw, cities).distinct())
        empty = [spark.createDataFrame([], x.schema) for x in (self.pollution, self.weather)]
        self.table = CityDays(spark, f"{self.root}/combined", self._combine(*empty).schema)

    @staticmethod
    def _combine(groups: DataFrame, weather: DataFrame) -> DataFrame:
        return combine(newest_group_per_day(groups), newest_row_per_day(weather))

    def combined(self) -> DataFrame:
        """The combined table as of the last micro-batch."""
        return self.table.read().select(*COMBINED)

    def rejects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rejects")

    def process(self, batch: DataFrame, micro_batch: int) -> None:
        """``foreachBatch`` handler: merges one micro-batch.

        Each use of ``batch`` reads all its files again, bodies of both feeds included, so the
        rows of a feed are kept, dealt over tasks once for all that parse them.
        """
        p_raw, w_raw = (kept(numbered(batch.where(F.col("feed") == feed).select(*RAW))) for feed in ("pollution", "weather"))
        changed, days = all_changed([self.pollution.add(p_raw, micro_batch), self.weather.add(w_raw, micro_batch)])
        self.table.replace(changed, self._combine(self.pollution.of(changed, days), self.weather.of(changed, days)), days)
        rejects = corrupt_payloads(p_raw, "pollution").unionByName(corrupt_payloads(w_raw, "weather"))
        rejects.write.mode("overwrite").parquet(f"{self.root}/rejects/micro_batch={micro_batch}")
        for rows in (changed, p_raw, w_raw):
            rows.unpersist()

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Starts the stream; with ``available_now`` it stops once caught up."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
