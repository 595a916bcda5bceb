SELECT year_value AS year, min(year_id) AS year_id FROM year_lookup GROUP BY year_value
