-- Student numbers whose usable roster lines give two or more distinct names, with the last name.
WITH s AS (SELECT file_path, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM roster_lines WHERE line IS NOT NULL)
SELECT f[1] AS key, count(*) AS n_lines, count(DISTINCT f[2]) AS n_names, arg_max(f[2], (file_path, line_no)) AS last_name
FROM s WHERE len(f) >= 2 GROUP BY 1 HAVING count(DISTINCT f[2]) >= 2
