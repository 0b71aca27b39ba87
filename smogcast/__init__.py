"""smogcast: clean, audit and forecast sensor time series with PySpark.

Every operator is a function from DataFrames to a DataFrame, keyed by
series (a station id by default), so one plan serves one station or a
million of them.  ``smogcast.plans`` composes the operators into the
jobs a data team runs (serving clean-up, training frames, audits,
model fits, forecasts); ``smogcast.streaming`` keeps the readings table
and its derived views up to date as live polls land.
"""

__version__ = "0.1.0"
