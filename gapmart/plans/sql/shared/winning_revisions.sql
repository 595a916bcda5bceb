-- The latest revision of each series and year, and how many different ones it has had.
WITH parsed AS (
    SELECT DISTINCT series_key, year_value AS year, revision_id, published_at,
        TRY_CAST(regexp_extract(
            cell, '\A${blank}*(${decimal})(?:${blank}+[bu])*${blank}*\z', 1
        ) AS DOUBLE) AS number
    FROM indicator_revisions
    WHERE series_key IS NOT NULL AND year_value IS NOT NULL
)
SELECT series_key, year, revision_id, if(isfinite(number), number, NULL) AS value,
    count(*) OVER cell AS revisions
FROM parsed
WINDOW cell AS (PARTITION BY series_key, year)
QUALIFY row_number() OVER (cell ORDER BY published_at DESC, revision_id DESC) = 1
