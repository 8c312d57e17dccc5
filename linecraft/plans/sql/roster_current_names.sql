-- Each student's last roster name in file order, dropped when that name is blank.
-- Blank: only tab, LF, VT, FF, CR, U+001C-U+001F, U+2028, U+2029 or space separators other than U+00A0, U+2007, U+202F.
WITH s AS (SELECT file_path, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM roster_lines WHERE line IS NOT NULL),
d AS (SELECT f[1] AS key, arg_max(f[2], (file_path, line_no)) AS name FROM s WHERE len(f) >= 2 GROUP BY 1)
SELECT key, name FROM d WHERE NOT regexp_full_match(name, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
