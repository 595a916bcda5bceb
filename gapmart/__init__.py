"""Star schemas, data quality checks and gender-gap reports from messy statistical extracts."""

__version__ = "0.1.0"
