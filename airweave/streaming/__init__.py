"""Structured Streaming jobs over landed raw files.

Raw rows arrive through a file stream (``feed, city, file_name, fetched_at,
n_bytes, body``).  Each micro-batch adds what its files hold to a state kept by
day, and recomputes only the city-days that changed.  A micro-batch retried
after a failure writes the same folders again, so it never applies twice.
"""
