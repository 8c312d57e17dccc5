-- Exam record lines split on commas with every empty field removed.
SELECT line_id, list_filter(string_split(line, ','), lambda x: x <> '') AS fields FROM exam_record_lines
