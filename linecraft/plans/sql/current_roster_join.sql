-- Exam records joined with the current roster name per student, blank names kept.
WITH s AS (SELECT file_path, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM roster_lines WHERE line IS NOT NULL),
d AS (SELECT f[1] AS key, arg_max(f[2], (file_path, line_no)) AS name FROM s WHERE len(f) >= 2 GROUP BY 1),
r AS (SELECT line_id, line, list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM exam_record_lines
      WHERE line IS NOT NULL)
SELECT r.line_id, d.key, d.name, r.line FROM r JOIN d ON r.f[1] = d.key
