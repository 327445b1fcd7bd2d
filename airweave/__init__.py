"""airweave: city air-quality and weather processing on Spark.

Raw responses of two web feeds (hourly pollution, daily weather) are landed as
rows of a raw table.  The library turns them into typed readings, daytime
city-day summaries, a weather table and a combined city-day table, keeps stored
tables up to date (batch, daily runs and Structured Streaming catch-up), exports
search-index documents and answers analytical questions over the results.

Every transform is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions so that Catalyst can prune, push down and pipeline it.
"""

__all__ = ["columns"]
