"""Gender-gap reports on education, employment and leadership, as DataFrame transformations.

A `statements` argument is the output of `stars.disclosures.clean_statements`. Sector, region
and field labels are not normalised, and nulls form a separate group.
"""
