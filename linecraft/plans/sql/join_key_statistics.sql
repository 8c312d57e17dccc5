-- Per join key: roster lines, exam record lines and the pairs they give.
WITH l AS (SELECT split_part(line, ',', 1) AS key, count(*) AS n FROM roster_lines WHERE line IS NOT NULL GROUP BY 1),
     r AS (SELECT split_part(line, ',', 1) AS key, count(*) AS n FROM exam_record_lines WHERE line IS NOT NULL GROUP BY 1)
SELECT coalesce(l.key, r.key) AS key, coalesce(l.n, 0) AS n_left, coalesce(r.n, 0) AS n_right,
       coalesce(l.n, 0) * coalesce(r.n, 0) AS n_pairs
FROM l FULL OUTER JOIN r ON l.key = r.key
