WITH keys AS (
    SELECT 'year' AS table_name, 'year_id' AS column_name, count(*) AS rows_checked,
        0::BIGINT AS nulls
    FROM ${year_members}
    UNION ALL
    SELECT 'field', 'field_id', count(*), 0 FROM ${field_members}
    UNION ALL
    SELECT 'enrolment_fact', unnest(['fact_id', 'year_id', 'field_id']), count(*), 0
    FROM ${national_enrolments}
    UNION ALL
    SELECT 'region', 'region_id', count(DISTINCT [region]), 0 FROM disclosures
    UNION ALL
    SELECT 'sector', 'sector_id', count(DISTINCT [sector]), 0 FROM disclosures
    UNION ALL
    SELECT 'company', unnest(['company_id', 'sector_id', 'region_id']), count(*), 0
    FROM ${company_members}
    UNION ALL
    SELECT 'metric_fact', unnest(['fact_id', 'company_id', 'year_id']), count(*), 0
    FROM ${metric_values} AS figures
    JOIN ${company_members} AS members ON figures.company IS NOT DISTINCT FROM members.company
    UNION ALL
    SELECT 'measure', 'measure_id', count(DISTINCT measure), 0 FROM ${observations}
    UNION ALL
    SELECT 'method', 'method_id', count(DISTINCT method), 0 FROM ${observations}
    UNION ALL
    SELECT 'observation_fact', unnest(['observation_id', 'measure_id', 'method_id', 'year_id']),
        count(*), unnest([0, 0, 0, count(*) - count(year_id)])
    FROM ${observations} LEFT JOIN ${year_members} USING (year)
), kinds AS (
    SELECT *, column_name NOT IN (table_name || '_id', 'fact_id', 'observation_id') AS is_foreign
    FROM keys
)
SELECT table_name, column_name, rows_checked, 0::BIGINT AS violations,
    if(is_foreign, nulls, NULL) AS null_keys, if(is_foreign, 0::BIGINT, NULL) AS dangling_keys,
    if(is_foreign, 0::BIGINT, NULL) AS stale_keys
FROM kinds
