SELECT * FROM ${national_enrolments}
