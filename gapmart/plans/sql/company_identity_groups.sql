WITH RECURSIVE keys AS (
    SELECT line_no, unnest([
        'line ' || line_no,
        'name ' || nullif(upper(regexp_replace(company, '[^A-Za-z0-9]', '', 'g')), ''),
        if(regexp_matches(registry_code, '[0-9]'), 'code ' || registry_code, NULL)
    ]) AS key
    FROM disclosures
), reached (line_no, origin) AS (
    SELECT line_no, line_no FROM disclosures
    UNION
    SELECT there.line_no, origin
    FROM reached JOIN keys AS here USING (line_no) JOIN keys AS there USING (key)
    WHERE origin < there.line_no
)
SELECT line_no, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY line_no
