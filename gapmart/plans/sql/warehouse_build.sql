SELECT 'region' AS table_name, count(DISTINCT [region]) AS row_count FROM disclosures
UNION ALL SELECT 'sector', count(DISTINCT [sector]) FROM disclosures
UNION ALL SELECT 'disclosure_wide', count(*) FROM ${statements}
UNION ALL SELECT 'company', count(*) FROM ${company_members}
UNION ALL SELECT 'metric_fact', count(*) FROM ${metric_values} AS figures
    JOIN ${company_members} AS members ON figures.company IS NOT DISTINCT FROM members.company
UNION ALL SELECT 'year', count(*) FROM ${year_members}
UNION ALL SELECT 'field', count(*) FROM ${field_members}
UNION ALL SELECT 'enrolment_fact', count(*) FROM ${national_enrolments}
UNION ALL SELECT 'measure', count(DISTINCT measure) FROM ${observations}
UNION ALL SELECT 'method', count(DISTINCT method) FROM ${observations}
UNION ALL SELECT 'observation_fact', count(*) FROM ${observations}
