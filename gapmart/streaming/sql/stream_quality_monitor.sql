SELECT filed_at::DATE AS filed_on, metric, count(*) AS statements,
    count(*) - count(value) AS missing, missing / statements AS missing_share
FROM ${numeric_disclosures}
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('^(men|women|.*_pct|.*_age)$')))
WHERE filed_at IS NOT NULL
GROUP BY 1, 2
