"""Named jobs: each takes a Spark session and the folder holding the tables."""
