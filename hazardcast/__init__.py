"""hazardcast: weather observations to risk alerts on Spark.

Two feeds (a city weather API and a station history API) publish JSON
observations to one topic.  The consumer decodes the topic, labels each
reading for rain, heat, frost, gust and humidity risk, keeps the greatest
label per location and raises alerts.  Every step is a DataFrame
transformation, so the same code serves batch backfills and Structured
Streaming jobs.

Layout:

* ``functions``  column expressions (parsing, risk bands, wind chill)
* ``sources``    tables, the topic, watch lists and HTTP fetching
* ``operators``  DataFrame -> DataFrame steps (decode, label, roll up, ...)
* ``sinks``      topic envelopes and versioned tables (replace / merge)
* ``plans``      whole jobs over a folder of tables, one per query name
* ``streaming``  the streaming jobs built from the same operators
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
