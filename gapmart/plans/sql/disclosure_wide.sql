SELECT * EXCLUDE (filed_at, sector, region) FROM ${statements}
