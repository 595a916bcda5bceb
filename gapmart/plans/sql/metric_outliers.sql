WITH placed AS (
    SELECT *, row_number() OVER (peers ORDER BY value) AS place, count(*) OVER peers AS n
    FROM ${metric_values}
    WINDOW peers AS (PARTITION BY metric, sector)
), fenced AS (
    SELECT line_no, metric, sector, value,
        max(value) FILTER (place = ceil(n / 4)) OVER peers AS q1,
        max(value) FILTER (place = ceil(3 * n / 4)) OVER peers AS q3
    FROM placed
    WHERE n >= 20
    WINDOW peers AS (PARTITION BY metric, sector)
)
SELECT * FROM fenced
WHERE value < q1 - 3 * (q3 - q1) - 1e-6 OR value > q3 + 3 * (q3 - q1) + 1e-6
