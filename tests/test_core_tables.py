"""The core tables against brute-force versions computed in plain Python."""

import pytest

from airweave.plans import queries as q
from tests import brute
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_pollution_daily(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(q.pollution_daily(spark, root).toPandas(), brute.pollution_daily(root), ["city_name", "time"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_daily(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(q.weather_daily(spark, root).toPandas(), brute.weather_daily(root), ["city_name", "time"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_combined(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    actual = q.backfill_combined(spark, root)
    assert actual.columns == list(brute.combined(root).columns)
    assert_same_rows(actual.toPandas(), brute.combined(root), ["city_name", "time"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_pollution_readings(spark, data_dir, folder):
    import pandas as pd

    root = f"{data_dir}/{folder}"
    expected = pd.DataFrame(brute.readings(root))
    actual = q.pollution_readings(spark, root).drop("components").toPandas()
    assert_same_rows(actual, expected, ["city_name", "batch", "pos"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_unzip(spark, data_dir, folder):
    import pandas as pd

    root = f"{data_dir}/{folder}"
    expected = pd.DataFrame(brute.weather_rows(root))
    actual = q.weather_unzip(spark, root).toPandas()
    assert_same_rows(actual, expected, ["city_name", "batch", "pos"])
