SELECT * FROM ${year_members}
