SELECT region, avg(board_pct) AS mean_board_pct, count(*) AS statements
FROM ${statements}
WHERE board_pct IS NOT NULL
GROUP BY region
