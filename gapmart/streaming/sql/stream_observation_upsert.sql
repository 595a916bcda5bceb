SELECT * FROM ${winning_revisions}
