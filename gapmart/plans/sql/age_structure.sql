WITH bodies (sector, body, age, young, middle, senior) AS (
    SELECT sector, 'staff', staff_age, staff_under30_pct, staff_30_50_pct, staff_over50_pct
    FROM ${statements}
    UNION ALL
    SELECT sector, 'board', board_age, board_under30_pct, board_30_50_pct, board_over50_pct
    FROM ${statements}
)
SELECT sector, body, count(*) AS statements, avg(age) AS mean_age, avg(young) AS under30_pct,
    avg(middle) AS from30_to50_pct, avg(senior) AS over50_pct
FROM bodies
WHERE COLUMNS(['age', 'young', 'middle', 'senior']) BETWEEN 0 AND 100
GROUP BY sector, body
