"""DataFrame transformations that clean each raw extract and build its dimension and fact tables."""

# Reporting year of the company statements. Its surrogate key is 1 in every year dimension.
BASE_YEAR = 2019
