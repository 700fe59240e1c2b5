"""Spark-native analytics for a web shop's clickstream, orders, card payments and sensors.

Functions take and return DataFrames; only readers, writers, gates and model
fits run jobs. See the README for the jobs and how to run them.
"""

__version__ = "0.1.0"
