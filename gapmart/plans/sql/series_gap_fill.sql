WITH cells AS (
    SELECT series_key, year, published, if(published IS NULL, NULL, year) AS known_year
    FROM ${current_cells}
    WHERE series_key IS NOT NULL
), bracketed AS (
    SELECT *,
        max(known_year) OVER past AS year0, arg_max(published, known_year) OVER past AS value0,
        min(known_year) OVER future AS year1, arg_min(published, known_year) OVER future AS value1
    FROM cells
    WINDOW past AS (PARTITION BY series_key ORDER BY year),
        future AS (PARTITION BY series_key ORDER BY year DESC)
)
SELECT series_key, year,
    coalesce(published, value0 + (value1 - value0) * (year - year0) / (year1 - year0)) AS value,
    CASE
        WHEN published IS NOT NULL THEN 'observed'
        WHEN value IS NOT NULL THEN 'filled'
        ELSE 'missing'
    END AS origin
FROM bracketed
