SELECT year_id, year_value AS year, false AS is_new FROM year_lookup
UNION ALL
SELECT row_number() OVER (ORDER BY year) + (SELECT coalesce(max(year_id), 0) FROM year_lookup),
    year, true
FROM (SELECT year FROM ${dated_totals} EXCEPT SELECT year_value FROM year_lookup)
