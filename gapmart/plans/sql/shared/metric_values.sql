-- One row per number in the statements.
SELECT * FROM ${statements}
UNPIVOT (value FOR metric IN (COLUMNS('^(men|women|.*_pct|.*_age)$')))
