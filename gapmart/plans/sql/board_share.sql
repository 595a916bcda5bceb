SELECT line_no,
    row_number() OVER (ORDER BY sector NULLS LAST, company NULLS LAST, line_no) AS position,
    sector, company, board_pct
FROM ${statements}
WHERE board_pct IS NOT NULL
