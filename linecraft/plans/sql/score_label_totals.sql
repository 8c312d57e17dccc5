-- Per label of the kept score lines: line count and 64-bit score sum.
WITH s AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines WHERE line IS NOT NULL)
SELECT f[1] AS label, count(*) AS n_lines, CAST(sum(CAST(f[2] AS BIGINT)) AS BIGINT) AS total
FROM s WHERE len(f) = 2 GROUP BY f[1]
