-- Per exam in labels T<term>-<exam>-<student number> of the kept score lines: lines, students, total and range.
WITH s AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines WHERE line IS NOT NULL),
k AS (SELECT f[1] AS label, CAST(f[2] AS BIGINT) AS sort_key FROM s WHERE len(f) = 2),
p AS (SELECT regexp_extract(label, '(?s)^T[0-9]+-([^-]+)-(.+)$', 1) AS exam,
             regexp_extract(label, '(?s)^T[0-9]+-([^-]+)-(.+)$', 2) AS student, sort_key
      FROM k WHERE regexp_full_match(label, '(?s)T[0-9]+-[^-]+-.+'))
SELECT exam, count(*) AS n_lines, count(DISTINCT student) AS n_students, CAST(sum(sort_key) AS BIGINT) AS total,
       min(sort_key) AS min_score, max(sort_key) AS max_score
FROM p GROUP BY exam
