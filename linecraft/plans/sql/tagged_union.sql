-- Roster rows tagged 1 and exam record rows tagged 2, by input.
SELECT CAST(1 AS TINYINT) AS tag, line_id, line FROM roster_lines
UNION ALL SELECT CAST(2 AS TINYINT) AS tag, line_id, line FROM exam_record_lines
