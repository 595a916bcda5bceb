SELECT * FROM ${enrolment_rows} WHERE is_total AND year IS NOT NULL
