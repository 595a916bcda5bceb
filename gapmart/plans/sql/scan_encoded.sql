SELECT * FROM ${enrolment_records}
