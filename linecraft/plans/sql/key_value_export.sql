-- Exam record rows per text before the first comma.
SELECT split_part(line, ',', 1) AS key, count(*) AS n FROM exam_record_lines WHERE line IS NOT NULL GROUP BY 1
