WITH labels AS (
    SELECT 'disclosures' AS table_name, column_name, variant
    FROM disclosures UNPIVOT (variant FOR column_name IN (sector, region))
    UNION ALL
    SELECT 'enrolments', column_name, variant
    FROM enrolments UNPIVOT (variant FOR column_name IN (field, institution))
), spellings AS (
    SELECT *, count(*) AS row_count,
        upper(replace(lower(regexp_replace(variant, '[^\pL\pM\pN]', '', 'g')), 'ß', 'ss')) AS plain
    FROM labels
    GROUP BY table_name, column_name, variant
)
SELECT table_name, column_name, variant, row_count, first_value(variant) OVER commonest AS usual,
    first_value(row_count) OVER commonest AS usual_row_count
FROM spellings
WHERE plain <> ''
WINDOW commonest AS (PARTITION BY column_name, plain ORDER BY row_count DESC, variant DESC)
QUALIFY variant <> usual
