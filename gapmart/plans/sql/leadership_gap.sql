SELECT line_no, sector, company, board_pct - management_pct AS gap,
    avg(gap) OVER (PARTITION BY sector) AS sector_mean_gap
FROM ${statements}
WHERE gap IS NOT NULL
