-- Pairs of lines from both tables read as one set; a path containing 'stu' puts a line on the left.
WITH mixed AS (SELECT file_path, line FROM roster_lines UNION ALL SELECT file_path, line FROM exam_record_lines),
     tagged AS (SELECT CASE WHEN contains(file_path, 'stu') THEN 1 ELSE 2 END AS tag,
                       split_part(line, ',', 1) AS key, line FROM mixed WHERE line IS NOT NULL)
SELECT l.key, l.line AS left_line, r.line AS right_line
FROM tagged l JOIN tagged r ON l.key = r.key WHERE l.tag = 1 AND r.tag = 2
