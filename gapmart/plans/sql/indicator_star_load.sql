WITH series AS (
    SELECT line_id, string_split(cells[1], ',') AS codes,
        replace(codes[5], '\TIME_PERIOD', '') AS geo,
        coalesce(codes[2], 'NA') || '_' || coalesce(codes[3], 'NA') AS measure,
        coalesce(codes[1], 'NA') || '_' || coalesce(codes[4], 'NA') AS method
    FROM ${series_records}
    WHERE coalesce(len(codes), 0) <= 5
), firsts AS (
    SELECT *, min(line_id) OVER (PARTITION BY measure) AS measure_seen,
        min(line_id) OVER (PARTITION BY method) AS method_seen
    FROM series
), keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY measure_seen) AS measure_id,
        dense_rank() OVER (ORDER BY method_seen) AS method_id
    FROM firsts
), parsed AS (
    SELECT line_id, year, TRY_CAST(regexp_extract(
        cell, '\A${blank}*(${decimal})(?:${blank}+[bu])*${blank}*\z', 1
    ) AS DOUBLE) AS number
    FROM ${series_record_cells}
)
SELECT row_number() OVER (ORDER BY year, line_id) AS observation_id,
    concat_ws('_', coalesce(geo, 'NA'), measure, method) AS name, geo, measure_id, measure,
    method_id, method, year, year_id, if(isfinite(number), number, NULL) AS value
FROM keyed JOIN parsed USING (line_id) LEFT JOIN ${stored_years} USING (year)
