WITH shares AS (
    SELECT *, 100 * women / nullif(men + women, 0) AS workforce_pct FROM ${yearly_statements}
)
SELECT company, report_year, line_no, lag(report_year) OVER in_time AS previous_year,
    workforce_pct, management_pct, board_pct,
    workforce_pct - lag(workforce_pct) OVER in_time AS workforce_change,
    management_pct - lag(management_pct) OVER in_time AS management_change,
    board_pct - lag(board_pct) OVER in_time AS board_change
FROM shares
WINDOW in_time AS (PARTITION BY company ORDER BY report_year)
