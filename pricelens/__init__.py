"""pricelens: a Spark-native pipeline and analytics library for commodity prices.

It lands tagged price files, spreadsheet price-index workbooks and live
exchange-rate quotes, cleans them into typed silver tables, builds a checked
star schema, and runs the regional, inflation-gap, correlation, regression and
forecasting reports on top of it, all as DataFrame plans.
"""

__version__ = "0.1.0"
