"""tradewind: market-trade analytics on Spark.

Turns captured feed frames and tick-topic records into typed ticks, rolls them
into per-symbol event-time bars, keeps keyed tick and bar tables that are safe
to replay into, and answers the history, lookback, latest-value and rolling
statistics queries a trading dashboard needs. Batch jobs and Structured
Streaming jobs share the same DataFrame functions.
"""

__version__ = "0.1.0"
