-- Exam record texts seen in two or more rows, with row count and distinct line ids.
SELECT line, count(*) AS n_rows, count(DISTINCT line_id) AS n_ids
FROM exam_record_lines WHERE line IS NOT NULL GROUP BY line HAVING count(*) >= 2
