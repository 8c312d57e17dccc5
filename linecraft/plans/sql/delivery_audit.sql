-- Per table and delivered file: line numbers, gaps below the highest, repeated rows, undecoded lines.
WITH a AS (SELECT 'essay_lines' AS source, file_path, line_no, line FROM essay_lines
           UNION ALL SELECT 'score_lines', file_path, line_no, line FROM score_lines
           UNION ALL SELECT 'roster_lines', file_path, line_no, line FROM roster_lines
           UNION ALL SELECT 'exam_record_lines', file_path, line_no, line FROM exam_record_lines)
SELECT source, file_path, count(DISTINCT line_no) AS n_lines,
       greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (line_no >= 1) AS n_missing,
       count(*) - count(DISTINCT line_no) AS n_repeated,
       count(DISTINCT line_no) FILTER (line IS NULL) AS n_undecoded
FROM a GROUP BY ALL
