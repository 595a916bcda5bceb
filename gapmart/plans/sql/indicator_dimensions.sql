SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY min(line_no)) AS member_id,
    label
FROM (SELECT line_no, measure, method FROM ${observations})
UNPIVOT (label FOR dimension IN (measure, method))
GROUP BY dimension, label
