-- Each label's last kept score line in file order (path, then line number).
WITH s AS (
  SELECT line_id, file_path, line_no, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines WHERE line IS NOT NULL),
kept AS (SELECT f[1] AS label, CAST(f[2] AS BIGINT) AS sort_key, line, line_id, file_path, line_no FROM s WHERE len(f) = 2)
SELECT label, arg_max(sort_key, (file_path, line_no)) AS sort_key, arg_max(line, (file_path, line_no)) AS line,
       arg_max(line_id, (file_path, line_no)) AS line_id
FROM kept GROUP BY label
