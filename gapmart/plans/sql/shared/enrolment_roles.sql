-- The header that fills each role of an enrolment file.
SELECT file_name,
    [name FOR name IN ['ANNO'] IF name IN header][1] AS year_column,
    [name FOR name IN ['AteneoNOME'] IF name IN header][1] AS institution_column,
    [name FOR name IN ['DESC_FoET2013', 'nome_facolta'] IF name IN header][1] AS field_column,
    [
        name FOR name IN ['SEX', 'Sesso', 'Genere', 'sesso', 'sesso_agg'] IF name IN header
    ][1] AS sex_column,
    [name FOR name IN ['ISC', 'num_iscritti'] IF name IN header][1] AS count_column,
    year_column || institution_column || field_column || sex_column || count_column
        IS NOT NULL AS loadable
FROM ${file_lines}
WHERE source = 'enrolment_lines' AND NOT is_record
