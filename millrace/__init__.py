"""millrace: streaming analytics operators on Spark's DataFrame and Structured Streaming APIs.

The package turns raw feeds (Kafka purchase records, socket-style line feeds, JSON and CSV
files) into typed records, running aggregates, time-window results, joins and keyed state.
Operators take and return DataFrames and work the same on a stream and on a table; the
``streaming`` package runs them as micro-batch queries, and ``plans`` holds the ready jobs.
"""

__version__ = "0.1.0"
