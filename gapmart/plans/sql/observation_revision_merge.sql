SELECT series_key, year, if(revision_id IS NULL, accepted, value) AS value, revision_id,
    CASE
        WHEN revision_id IS NULL THEN 'kept'
        WHEN line_no IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM ${current_cells} FULL JOIN ${winning_revisions} USING (series_key, year)
WHERE series_key IS NOT NULL
