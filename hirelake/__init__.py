"""A job-market lakehouse on Spark that turns raw job-board feeds into a star schema and market reports."""

__version__ = "0.1.0"
