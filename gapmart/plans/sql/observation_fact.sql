WITH firsts AS (
    SELECT *, min(line_no) OVER (PARTITION BY measure) AS measure_seen,
        min(line_no) OVER (PARTITION BY method) AS method_seen
    FROM ${observations}
)
SELECT row_number() OVER (ORDER BY year, line_no) AS observation_id,
    concat_ws('_', coalesce(geo, 'NA'), measure, method) AS name,
    dense_rank() OVER (ORDER BY measure_seen) AS measure_id, year_id,
    dense_rank() OVER (ORDER BY method_seen) AS method_id, value, geo, year
FROM firsts LEFT JOIN ${stored_years} USING (year)
