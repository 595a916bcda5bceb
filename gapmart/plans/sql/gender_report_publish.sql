SELECT metric AS section,
    if(metric IN ('board_pct', 'management_pct'), region, sector) AS label,
    if(metric IN ('women', 'men'), sum(value), avg(value)) AS value, count(*) AS basis
FROM ${metric_values} SEMI JOIN sector_fields USING (sector)
WHERE metric IN ('women', 'men', 'board_pct', 'management_pct', 'pay_pct')
GROUP BY 1, 2
UNION ALL
SELECT 'students_' || lower(sex_code), field, sum(students)::DOUBLE, count(*)
FROM ${dated_totals}
WHERE year = 2019 AND sex_code IS NOT NULL AND students IS NOT NULL
GROUP BY 1, 2
UNION ALL
SELECT 'labour_gap', series_key, accepted, 1
FROM ${current_cells}
WHERE year = 2019 AND accepted IS NOT NULL
