"""Data quality checks for values lost in cleaning and for assumptions the star schemas rely on.

All checks take and return DataFrames.
"""
