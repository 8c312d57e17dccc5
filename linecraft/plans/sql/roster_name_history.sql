-- Each roster line whose name differs from that of the student's usable line before it, in file order.
WITH s AS (SELECT line_id, file_path, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM roster_lines WHERE line IS NOT NULL),
n AS (SELECT f[1] AS key, line_id, file_path, line_no, f[2] AS new_name,
             lag(f[2]) OVER (PARTITION BY f[1] ORDER BY file_path, line_no, line_id, f[2]) AS old_name
      FROM s WHERE len(f) >= 2)
SELECT key, row_number() OVER (PARTITION BY key ORDER BY file_path, line_no, line_id, new_name) AS change_no, line_id, old_name, new_name,
       regexp_full_match(new_name, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') AS is_blank
FROM n WHERE old_name <> new_name
