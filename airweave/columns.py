"""Column names and orders shared by every table."""

# The eight pollutant components read from each hourly reading.
COMPONENTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]

# The ten daily weather metrics requested from the archive feed, in table order.
METRICS = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "snowfall_sum",
    "cloudcover_mean",
    "windgusts_10m_max",
    "winddirection_10m_dominant",
    "shortwave_radiation_sum",
    "et0_fao_evapotranspiration",
]

FEEDS = ["pollution", "weather"]

POLLUTION_DAILY = COMPONENTS + ["aqi_mode", "lat", "lon", "time", "city_name", "population"]

WEATHER_DAILY = ["time"] + METRICS + ["lat", "lon", "city_name", "population"]

COMBINED = POLLUTION_DAILY + METRICS

READINGS = (
    ["city_name", "batch", "fetched_at", "pos", "lon", "lat", "dt", "aqi"]
    + COMPONENTS
    + ["timestamp", "components"]
)

WEATHER_ROWS = ["city_name", "batch", "fetched_at", "pos", "time"] + METRICS + ["lat", "lon"]

RAW = ["city", "file_name", "fetched_at", "n_bytes", "body"]

# Daytime hours (UTC, both ends included) of the two processing profiles.
BACKFILL_HOURS = (6, 23)
DAILY_HOURS = (6, 22)
