"""stockflow: periodic stock-and-flow reporting on Apache Spark.

The package turns landed statistics cubes, spreadsheet rows, report text and
projection files into tidy monthly series and report datasets: category shares,
period-end levels, calendar lags, year-to-date changes, seasonal baselines,
forecast gaps and target breaches.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
