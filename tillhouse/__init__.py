"""Build a star schema, reports and customer features from raw retail invoice CSV files."""

__version__ = "0.1.0"
