-- Roster lines with two or more non-empty fields as key-name rows with their position.
WITH s AS (SELECT file_path, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM roster_lines WHERE line IS NOT NULL)
SELECT file_path, line_no, f[1] AS key, f[2] AS name FROM s WHERE len(f) >= 2
