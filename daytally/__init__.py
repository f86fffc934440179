"""daytally: batch analytics on card transaction deliveries, built on Spark DataFrames.

The library ingests delivered transaction files into versioned tables, removes copies and
invalid amounts, sums the rest per customer and day, and upserts those totals into a keyed
serving table so that reruns are safe. Around that core it offers load checks, data-quality
reports, time-series reports over daily totals, sketches for cheap monitoring, test-data
generation and streaming variants of the daily totals.

Subpackages:

- ``functions``: column expressions (days, amounts, ids, CSV fields, hash draws).
- ``operators``: DataFrame -> DataFrame building blocks (dedup, aggregates, windows, sketches).
- ``sources``: reading and writing files and versioned or keyed tables.
- ``plans``: whole jobs that read a folder of input tables and return a DataFrame.
- ``streaming``: Structured Streaming jobs over deliveries dropped into a landing folder.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
