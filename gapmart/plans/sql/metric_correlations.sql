WITH found AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS statements,
        CASE
            WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value)
        END AS correlation
    FROM ${metric_values} AS a JOIN ${metric_values} AS b USING (line_no)
    GROUP BY a.metric, b.metric
), pairs AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b
    FROM ${metrics} AS a JOIN ${metrics} AS b ON a.metric_no < b.metric_no
)
SELECT metric_a, metric_b, coalesce(statements, 0) AS statements, correlation
FROM pairs LEFT JOIN found USING (metric_a, metric_b)
