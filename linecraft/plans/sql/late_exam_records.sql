-- Exam record lines whose first YYYY-MM-DD field lies more than two days before the UTC arrival date.
WITH r AS (
  SELECT line_id, file_path, arrived_at, line,
         list_filter(string_split(line, ','), lambda x: regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS dates
  FROM exam_record_lines WHERE line IS NOT NULL),
d AS (
  SELECT line_id, split_part(line, ',', 1) AS key,
         split_part(split_part(file_path, '/landing/record/', 2), '/', 1) AS folder,
         TRY_CAST(dates[1] AS DATE) AS exam_date, CAST(timezone('UTC', arrived_at) AS DATE) AS arrived_date
  FROM r)
SELECT line_id, key, folder, exam_date, arrived_date, CAST(date_diff('day', exam_date, arrived_date) AS INTEGER) AS days_late
FROM d WHERE exam_date IS NOT NULL AND date_diff('day', exam_date, arrived_date) > 2
