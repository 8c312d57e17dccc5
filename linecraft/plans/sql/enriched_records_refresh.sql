-- The lookup join over all lines, with the last month in which each row arrived or its student's name changed.
WITH e AS (SELECT file_path, line_no, strftime(arrived_at, '%Y-%m') AS month,
                  list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM roster_lines WHERE line IS NOT NULL),
months AS (SELECT DISTINCT month FROM e),
seen AS (SELECT f[1] AS key, months.month, arg_max(f[2], (file_path, line_no)) AS last_name
         FROM months JOIN e ON e.month <= months.month WHERE len(f) >= 2 GROUP BY ALL),
usable AS (SELECT key, month, CASE WHEN NOT regexp_full_match(last_name, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
                                   THEN last_name END AS name FROM seen),
steps AS (SELECT *, lag(name) OVER (PARTITION BY key ORDER BY month) IS DISTINCT FROM name AS changed FROM usable),
names AS (SELECT key, arg_max(coalesce(name, ''), month) AS name, arg_max(name IS NULL, month) AS hidden,
                 max(month) FILTER (changed) AS changed FROM steps GROUP BY 1),
r AS (SELECT line_id, strftime(arrived_at, '%Y-%m') AS month, list_filter(string_split(line, ','), lambda x: x <> '') AS f
      FROM exam_record_lines WHERE line IS NOT NULL)
SELECT line_id, key, name, f[2] AS f1, f[3] AS f2, greatest(month, changed) AS changed_in
FROM r JOIN names ON f[1] = key WHERE NOT hidden
