-- Band of every kept score line: three fixed bands of width 34 up to 100.
WITH s AS (
  SELECT line_id, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines WHERE line IS NOT NULL),
kept AS (SELECT line_id, CAST(f[2] AS BIGINT) AS sort_key FROM s WHERE len(f) = 2)
SELECT line_id, sort_key, CAST(CASE WHEN sort_key >= 100 THEN 2 ELSE sort_key // 34 END AS INTEGER) AS band FROM kept
