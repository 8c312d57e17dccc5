-- Exam record rows the enrichment drops, with the reason: null, empty, no_entry or blank_name.
WITH s AS (SELECT file_path, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM roster_lines WHERE line IS NOT NULL),
d AS (SELECT f[1] AS key, arg_max(f[2], (file_path, line_no)) AS name FROM s WHERE len(f) >= 2 GROUP BY 1),
r AS (SELECT line_id, line, list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM exam_record_lines),
c AS (SELECT r.line_id, r.line,
             CASE WHEN r.line IS NULL THEN 'null' WHEN len(r.f) = 0 THEN 'empty' WHEN d.key IS NULL THEN 'no_entry'
                  WHEN regexp_full_match(d.name, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') THEN 'blank_name' END AS reason
      FROM r LEFT JOIN d ON r.f[1] = d.key)
SELECT line_id, line, reason FROM c WHERE reason IS NOT NULL
