-- Score statistics of students on the roster: per class and subject, per class, per subject and over all.
WITH e AS (SELECT file_path, line_no, line_id, list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM roster_lines WHERE line IS NOT NULL),
c AS (SELECT f[1] AS key, coalesce(arg_max(f[3], (file_path, line_no, line_id)) FILTER (len(f) >= 3), '') AS class
      FROM e WHERE len(f) >= 2 GROUP BY 1),
d AS (SELECT DISTINCT file_path, line_no, line FROM exam_record_lines WHERE line IS NOT NULL),
s AS (SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM d),
r AS (SELECT f[1] AS key, f[2] AS subject, try_cast(f[3] AS BIGINT) AS score FROM s
      WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL)
SELECT CASE grouping(class, subject) WHEN 0 THEN 'class_subject' WHEN 1 THEN 'class' WHEN 2 THEN 'subject' ELSE 'all' END AS level,
       coalesce(class, '') AS class, coalesce(subject, '') AS subject, count(DISTINCT key) AS n_students, count(*) AS n_results,
       avg(score) AS mean_score, median(score) AS median_score
FROM r JOIN c USING (key) GROUP BY GROUPING SETS ((class, subject), (class), (subject), ()) HAVING count(*) > 0
