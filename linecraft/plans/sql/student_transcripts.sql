-- Per named student and subject: results, the last score in file order and its place among named students.
WITH e AS (SELECT file_path, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM roster_lines WHERE line IS NOT NULL),
names AS (SELECT f[1] AS key, arg_max(f[2], (file_path, line_no)) AS name FROM e WHERE len(f) >= 2 GROUP BY 1),
d AS (SELECT DISTINCT file_path, line_no, line FROM exam_record_lines WHERE line IS NOT NULL),
s AS (SELECT file_path, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM d),
r AS (SELECT file_path, line_no, f[1] AS key, f[2] AS subject, try_cast(f[3] AS BIGINT) AS score
      FROM s WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL),
t AS (SELECT key, subject, count(*) AS n_results, arg_max(score, (file_path, line_no)) AS score FROM r GROUP BY ALL)
SELECT key, name, subject, n_results, score, rank() OVER (PARTITION BY subject ORDER BY score DESC) AS place
FROM t JOIN names USING (key)
WHERE NOT regexp_full_match(name, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
