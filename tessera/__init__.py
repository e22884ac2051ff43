"""tessera: PySpark jobs for trades, football API data and client telemetry.

The library turns three kinds of raw input into checked, query-ready tables:

* brokerage trades -> same-day round trips ("day trades") per account,
* stored football API answers -> raw tables, dimensions and a participation fact,
* hourly client telemetry logs -> bronze, silver and a per-user software
  version history with point-in-time analytics.

Everything is expressed with the DataFrame, Spark SQL and Structured Streaming
APIs so that Catalyst plans the work and the cluster runs it.
"""

__version__ = "0.1.0"
