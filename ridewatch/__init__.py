"""ridewatch: wait-time analytics for live theme-park feeds on Apache Spark.

Feed documents are flattened into keyed ride events, topic records are decoded
into typed ride updates, and the updates are counted, windowed, ranked and stored.
Every operator is a function from DataFrame to DataFrame, so the same code serves
landed history (batch) and live topics (Structured Streaming).
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
