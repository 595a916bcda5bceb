SELECT column_name, row_count AS null_count,
    (row_number() OVER (ORDER BY row_count DESC, column_name))::INTEGER AS position
FROM ${domains}
WHERE table_name = 'disclosures' AND value IS NULL
