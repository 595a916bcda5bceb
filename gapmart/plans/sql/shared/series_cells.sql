-- Every year cell of the series: the value that cleaning accepts, and the one published.
WITH cells AS (
    SELECT line_no, series_key, string_split(series_key, ',') AS codes,
        year_column[2:]::INTEGER AS year, regexp_extract_all(cell, '[^[:space:]]+') AS tokens
    FROM indicators UNPIVOT INCLUDE NULLS (cell FOR year_column IN (COLUMNS('^y[0-9]{4}$')))
), parsed AS (
    SELECT *, tokens[2:] AS flags,
        TRY_CAST(regexp_extract(tokens[1], '\A${decimal}\z') AS DOUBLE) AS number
    FROM cells
)
SELECT line_no, series_key, codes, year, flags,
    if(isfinite(number), number, NULL) AS published,
    if(list_has_all(['b', 'u'], flags), published, NULL) AS accepted
FROM parsed
