"""Watch and search analytics for a subscription video service, built on Spark DataFrames."""

__version__ = "0.1.0"
