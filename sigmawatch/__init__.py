"""sigmawatch: baseline-deviation alerting over network benchmark time series, on Spark.

Samples are compared with the mean and standard deviation of their own series (a stored
snapshot or their own recent history); values that break both a sigma band and a percentage band
become alert rows, appended to alert tables and written as structured log records.
"""

__version__ = "0.1.0"
