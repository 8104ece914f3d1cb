"""pulseboard: retail sales and customer-support tweets, enriched and related on Spark.

The library turns raw order lines and support tweets (CSV rows or JSON messages on
topics) into two fact tables, ``fact_sales`` and ``fact_tweets``, and relates daily
complaints to daily revenue. Every step is a DataFrame transformation, so the same
code runs in batch jobs and inside Structured Streaming queries.

Sub-packages:

* ``functions`` -- Column -> Column helpers: date parsing, JSON decoding, text rules.
* ``operators`` -- DataFrame -> DataFrame enrichment: gender, sentiment, brand rules,
  feed quality checks.
* ``sources`` -- table, CSV, topic and warehouse readers and writers.
* ``plans`` -- the composed jobs (facts, rollups, correlations, reports).
* ``streaming`` -- streaming jobs and exactly-once sinks.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
