"""A retail data warehouse on Spark that cleans raw extracts, loads a star schema and builds reports."""

__version__ = "0.1.0"
