-- Every roster and exam record row tagged 1 when its file path contains 'stu', else 2.
SELECT line_id, CAST(CASE WHEN contains(file_path, 'stu') THEN 1 ELSE 2 END AS TINYINT) AS tag, line
FROM (SELECT line_id, file_path, line FROM roster_lines UNION ALL SELECT line_id, file_path, line FROM exam_record_lines)
