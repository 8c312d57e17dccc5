-- Two-field score lines by integer score descending, ties by line, with output positions.
WITH s AS (
  SELECT line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines WHERE line IS NOT NULL),
kept AS (SELECT CAST(f[2] AS BIGINT) AS sort_key, line FROM s WHERE len(f) = 2)
SELECT row_number() OVER (ORDER BY sort_key DESC, line) AS pos, sort_key, line FROM kept
