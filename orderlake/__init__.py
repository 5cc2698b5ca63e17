"""Bronze, silver and gold jobs for an order feed, written with PySpark DataFrames."""

__version__ = "0.1.0"
