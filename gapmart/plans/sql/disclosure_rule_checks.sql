WITH band_sums AS (
    SELECT line_no,
        staff_under30_pct + staff_30_50_pct + staff_over50_pct AS staff,
        board_under30_pct + board_30_50_pct + board_over50_pct AS board
    FROM ${statements}
)
SELECT line_no, 'negative_count' AS rule, metric AS subject, value AS observed
FROM ${metric_values}
WHERE metric IN ('men', 'women') AND value < 0
UNION ALL
SELECT line_no, 'share_range', metric, value
FROM ${metric_values}
WHERE ends_with(metric, '_pct') AND metric <> 'pay_pct' AND value NOT BETWEEN 0 AND 100
UNION ALL
SELECT line_no, 'band_sum', body, total
FROM band_sums UNPIVOT (total FOR body IN (staff, board))
WHERE round(total, 6) NOT BETWEEN 98 AND 102
