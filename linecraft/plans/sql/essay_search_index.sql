-- For each word and essay file: occurrences and the lines that hold it.
WITH w AS (SELECT file_path, line_no, lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}]+'))) AS word FROM essay_lines WHERE line IS NOT NULL)
SELECT word, file_path, count(*) AS cnt, list_sort(list_distinct(list(line_no))) AS line_nos FROM w GROUP BY ALL
