SELECT company_id, company, sector, region, false AS is_new FROM company_lookup
UNION ALL
SELECT row_number() OVER (ORDER BY company_id)
        + (SELECT coalesce(max(company_id), 0) FROM company_lookup),
    company, sector, region, true
FROM ${company_members} AS seen
ANTI JOIN company_lookup AS known
    ON seen.company IS NOT DISTINCT FROM known.company
    AND seen.sector IS NOT DISTINCT FROM known.sector
    AND seen.region IS NOT DISTINCT FROM known.region
