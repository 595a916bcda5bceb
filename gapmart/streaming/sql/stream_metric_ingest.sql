SELECT line_no, metric, company_id, value
FROM ${metric_values} AS figures
LEFT JOIN company_lookup ON figures.company IS NOT DISTINCT FROM company_lookup.company
