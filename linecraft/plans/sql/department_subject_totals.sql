-- Per department folder and subject over record lines with three or more compact fields: lines, scored lines, total.
WITH r AS (SELECT split_part(split_part(file_path, '/landing/record/', 2), '/', 1) AS department,
                  list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM exam_record_lines WHERE line IS NOT NULL),
j AS (SELECT department, f[2] AS subject,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS score
      FROM r WHERE len(f) >= 3)
SELECT department, subject, count(*) AS n_lines, count(score) AS n_scored, CAST(coalesce(sum(score), 0) AS BIGINT) AS total
FROM j GROUP BY department, subject
