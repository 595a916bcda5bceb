WITH ranked AS (
    SELECT series_key, year, codes[5] AS geo, published AS value, count(*) OVER contest AS areas,
        rank() OVER (contest ORDER BY abs(published)) AS gap_rank
    FROM ${current_cells}
    WHERE len(codes) = 5 AND codes[5] NOT IN ('BLOC_ALL', 'BLOC12') AND published IS NOT NULL
    WINDOW contest AS (PARTITION BY codes[1:4], year)
)
SELECT later.*, later.gap_rank - earlier.gap_rank AS rank_change
FROM ranked AS later
LEFT JOIN ranked AS earlier
    ON earlier.series_key = later.series_key AND earlier.year = later.year - 1
