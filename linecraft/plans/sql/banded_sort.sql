-- Two-field score lines in three fixed bands (width 34, cap 100), each sorted descending.
WITH s AS (
  SELECT line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines WHERE line IS NOT NULL),
kept AS (SELECT CAST(f[2] AS BIGINT) AS sort_key, line FROM s WHERE len(f) = 2),
banded AS (SELECT CAST(CASE WHEN sort_key >= 100 THEN 2 ELSE sort_key // 34 END AS INTEGER) AS band, sort_key, line
           FROM kept)
SELECT band, row_number() OVER (PARTITION BY band ORDER BY sort_key DESC, line) AS pos, sort_key, line FROM banded
