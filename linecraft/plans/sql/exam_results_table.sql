-- Every delivered exam record line with three or more fields, once, as a typed result.
WITH d AS (SELECT DISTINCT file_path, line_no, line FROM exam_record_lines WHERE line IS NOT NULL),
s AS (SELECT file_path, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM d)
SELECT file_path, line_no, f[1] AS student_number, f[2] AS subject,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS score,
       try_cast(list_filter(f[3:], lambda x: regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             AND x >= '0001' AND try_cast(x AS DATE) IS NOT NULL)[1] AS DATE) AS exam_date,
       nullif(regexp_extract(file_path, 'dept=([^/]*)', 0), '')[6:] AS department
FROM s WHERE len(f) >= 3
