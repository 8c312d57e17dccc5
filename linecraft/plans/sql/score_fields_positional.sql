-- Positional fields of every score line: trailing empty fields dropped.
SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ','), ',') END AS fields
FROM score_lines
