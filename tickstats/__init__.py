"""tickstats: order-book tick analytics on Apache Spark.

The library turns raw level-2 feed messages into typed ticks, keeps per-key
running counts, running means and count-based moving averages in arrival
order, replays captures and topics in batch or as Structured Streaming jobs,
reads result files back into reports, and counts words in text files.

Every job is a function from DataFrames to a DataFrame, declared with the
DataFrame API so that Catalyst plans it; see ``tickstats.plans`` for the
named jobs and ``tickstats.streaming`` for the long-running ones.
"""

__version__ = "0.1.0"
