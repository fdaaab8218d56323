"""haulstream: truck-telemetry stream analytics on Spark DataFrames.

The same transforms serve stored topic tables (batch) and live topics
(Structured Streaming): decode JSON events, join geo and speed events in
event time, compute windowed statistics, deduplicate driver/truck pairs,
keep keyed running counts with idle timeouts, generate state-heavy window
workloads and read streaming progress logs back as tables.
"""

__version__ = "0.1.0"
