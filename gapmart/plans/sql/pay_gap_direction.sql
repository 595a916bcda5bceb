SELECT direction, count(pay_pct) AS statements,
    count(pay_pct) / nullif(sum(count(pay_pct)) OVER (), 0) AS share
FROM (VALUES (-1, 'below'), (0, 'equal'), (1, 'above')) AS directions (side, direction)
LEFT JOIN ${statements} ON sign(pay_pct - 100) = side
GROUP BY direction
