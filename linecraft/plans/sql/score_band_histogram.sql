-- Kept score lines per band with the lowest and highest score of each band.
WITH s AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines WHERE line IS NOT NULL),
kept AS (SELECT CAST(f[2] AS BIGINT) AS sort_key FROM s WHERE len(f) = 2),
banded AS (SELECT CAST(CASE WHEN sort_key >= 100 THEN 2 ELSE sort_key // 34 END AS INTEGER) AS band, sort_key FROM kept)
SELECT band, count(*) AS n_lines, min(sort_key) AS min_key, max(sort_key) AS max_key FROM banded GROUP BY band
