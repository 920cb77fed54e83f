"""tickmetrics: market-data and telemetry analytics as Spark DataFrame jobs.

Market tables (trades, order-book snapshots, orders, pipeline latencies) become
candles, depth maps, summaries and KPIs; metric samples, scrapes, probe results
and container/proxy logs become counter rates, histogram quantiles, health
states and alerts.  Every operator is a lazy function from DataFrames to a
DataFrame, so Catalyst plans each job as a whole.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
