-- Each named company's last filing for each reporting year.
SELECT * FROM ${history_rows}
WHERE company IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY company, report_year ORDER BY filed_at DESC NULLS LAST, line_no DESC
) = 1
