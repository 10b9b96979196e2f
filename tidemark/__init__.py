"""tidemark: market time-series features, forecasting, position sizing and backtests on Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation that handles any number of
series at once: a series key (``market`` for candles, ``series`` for factor panels) plus an
explicit ordering column.  Windows count rows, never calendar days.
"""

__version__ = "0.1.0"
