-- Exam record lines keyed by the text before the first comma.
SELECT line_id, split_part(line, ',', 1) AS key, line FROM exam_record_lines WHERE line IS NOT NULL
