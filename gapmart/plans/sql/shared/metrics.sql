-- The 13 metrics and their order.
SELECT * FROM (VALUES
    (1, 'men'), (2, 'women'), (3, 'board_pct'), (4, 'management_pct'), (5, 'pay_pct'),
    (6, 'staff_age'), (7, 'staff_under30_pct'), (8, 'staff_30_50_pct'), (9, 'staff_over50_pct'),
    (10, 'board_age'), (11, 'board_under30_pct'), (12, 'board_30_50_pct'), (13, 'board_over50_pct')
) AS metrics (metric_no, metric)
