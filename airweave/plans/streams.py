"""Streaming jobs over the raw tables: each takes ``(spark, root)``.

The tables are read as streams until all files present are processed.  State,
output and progress live below ``state``; started again with the same folder, a
job takes only files that are new.  Without one it starts afresh in the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airweave.plans.inputs import Inputs
from airweave.session import configure
from airweave.sinks.store import staging_path
from airweave.streaming.alerts import PoorAirAlerts
from airweave.streaming.catchup import CombinedCatchUp
from airweave.streaming.landing import LandingVolume
from airweave.streaming.state import table_stream


def _catch_up(job: CombinedCatchUp | PoorAirAlerts | LandingVolume, root: str, state: str) -> None:
    job.run(table_stream(job.spark, root), f"{state}/progress").awaitTermination()


def incremental_catchup(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The combined table kept up to date from files as they land."""
    state = state or staging_path(spark, "catchup")
    job = CombinedCatchUp(spark, Inputs(spark, root).cities, state)
    _catch_up(job, root, state)
    return job.combined()


def poor_air_alerts_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Hours with very poor air, corrected when a newer version of a file lands."""
    state = state or staging_path(spark, "alerts")
    job = PoorAirAlerts(configure(spark), state)
    _catch_up(job, root, state)
    return job.alerts()


def landing_volume_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Files and bytes landed per feed and UTC hour."""
    state = state or staging_path(spark, "landing")
    job = LandingVolume(configure(spark), state)
    _catch_up(job, root, state)
    return job.volume()
