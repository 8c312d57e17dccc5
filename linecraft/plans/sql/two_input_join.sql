-- Every pair of a roster line and an exam record line with equal text before the first comma.
WITH l AS (SELECT split_part(line, ',', 1) AS key, line FROM roster_lines WHERE line IS NOT NULL),
     r AS (SELECT split_part(line, ',', 1) AS key, line FROM exam_record_lines WHERE line IS NOT NULL)
SELECT l.key, l.line AS left_line, r.line AS right_line FROM l JOIN r ON l.key = r.key
