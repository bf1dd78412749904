"""crowdmood: crowd-mood market analytics on Spark.

Forum posts, short messages, exchange trades and candles go in; a daily crowd
bias, a feature table comparing each day with past market events, and a
BUY / SELL / HOLD signal per coin come out.  Every step is a DataFrame
transformation, so the same code runs on one laptop core or a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
