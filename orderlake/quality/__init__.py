"""Data quality checks that gate jobs, and monitors that report problems in the feed."""
