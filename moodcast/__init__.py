"""moodcast: relate music listening to weather across cities and days, on Spark.

Landed chart and weather data is flattened into a date-partitioned lake,
chart mood is aggregated per region and day, joined to same-day city
weather, scored with the City Depression Index and served as statistics,
dashboard queries and search documents.

Subpackages:

- ``functions``: declared schemas and reusable column expressions.
- ``sources``: readers for the landed tables, raw JSON layers and payloads.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: runnable jobs that read tables by folder and compose operators.
- ``streaming``: Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
