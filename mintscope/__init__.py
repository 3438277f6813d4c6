"""Spark analytics for digital-asset marketplace sales.

The package turns marketplace sale events into a four-table warehouse
(accounts, collections, assets, sales), keeps daily and weekly rollups of
prices, volumes, candles and distinct traders, and answers ranking,
time-series and per-account questions.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole query; I/O happens
only in ``sources``, ``sinks`` and ``jobs``.
"""

__version__ = "0.1.0"
