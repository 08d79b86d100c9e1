"""A multi-user data warehouse for music listening history, built on Spark DataFrames and Parquet."""

__version__ = "0.1.0"
