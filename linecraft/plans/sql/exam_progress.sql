-- Share of an exam's students with a lower score than each student, next to that in the student's exam before.
WITH s AS (SELECT file_path, line_no, line_id, string_split(rtrim(line, ','), ',') AS f FROM score_lines WHERE rtrim(line, ',') <> ''),
p AS (SELECT *, regexp_extract(f[1], '^T([0-9]+)-([0-9]+)-([0-9]+)$', ['term', 'exam', 'student']) AS label, f[2]::BIGINT AS score
      FROM s WHERE len(f) = 2 AND regexp_full_match(f[1], 'T[0-9]+-[0-9]+-[0-9]+')),
l AS (SELECT try_cast(label.term AS BIGINT) AS term, try_cast(label.exam AS BIGINT) AS exam, label.student AS student,
             arg_max(score, (file_path, line_no, line_id)) AS score FROM p GROUP BY ALL),
r AS (SELECT *, (rank() OVER (PARTITION BY term, exam ORDER BY score) - 1) / count(*) OVER (PARTITION BY term, exam) AS share_below
      FROM l WHERE term IS NOT NULL AND exam IS NOT NULL)
SELECT *, lag(share_below) OVER (PARTITION BY student ORDER BY term, exam) AS prev_share_below FROM r
