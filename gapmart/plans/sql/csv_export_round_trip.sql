SELECT line_no, nullif(raw.company, '') AS company, nullif(raw.sector, '') AS sector,
    nullif(raw.region, '') AS region, nullif(raw.notes, '') AS notes, parsed.board_pct
FROM disclosures AS raw JOIN ${numeric_disclosures} AS parsed USING (line_no)
