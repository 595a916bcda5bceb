-- The numeric statements of the companies that are not blocklisted.
SELECT * FROM ${numeric_disclosures} ANTI JOIN blocklist USING (company)
