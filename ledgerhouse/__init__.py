"""A retail banking data warehouse on Spark that builds a star schema and reports from delimited files."""

__version__ = "0.1.0"
