"""barwise: ordered-series features, labels, models and evaluation for OHLCV bars on Spark.

Every operator takes and returns a DataFrame. Series are identified by key columns
(``symbol`` by default) and ordered by ``date_time``; windows count rows, not minutes.
Long series are cut into fixed-size blocks with a look-back halo, so no single
symbol is ever processed by one task.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
