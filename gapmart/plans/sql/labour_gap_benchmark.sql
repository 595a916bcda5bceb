WITH cells AS (
    SELECT series_key, year, codes[1:4] AS subject, codes[5] AS geo, accepted AS value
    FROM ${current_cells}
    WHERE len(codes) = 5
), benchmarks AS (
    SELECT subject, year, value AS benchmark FROM cells WHERE geo = 'BLOC_ALL'
)
SELECT series_key, year, geo, value, benchmark, value - benchmark AS difference
FROM cells LEFT JOIN benchmarks USING (subject, year)
WHERE geo <> 'BLOC_ALL' AND value IS NOT NULL
