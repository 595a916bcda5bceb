WITH unknown AS (
    SELECT DISTINCT company, upper(regexp_replace(company, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM disclosures ANTI JOIN company_lookup USING (company)
    WHERE company IS NOT NULL
), known AS (
    SELECT company_id, company AS matched_name,
        upper(regexp_replace(company, '[^A-Za-z0-9]', '', 'g')) AS known_plain,
        length(known_plain) + unnest([-1, 0, 1]) AS reachable_length
    FROM company_lookup
)
SELECT company, company_id, matched_name, levenshtein(plain, known_plain)::INTEGER AS distance
FROM unknown
LEFT JOIN known ON length(plain) = reachable_length
    AND plain <> '' AND known_plain <> '' AND levenshtein(plain, known_plain) <= 1
QUALIFY row_number() OVER (PARTITION BY company ORDER BY distance, company_id) = 1
