-- Results dated by day, by month or not at all, as exactly as leaves five students in each subject and period.
WITH d AS (SELECT DISTINCT file_path, line_no, line FROM exam_record_lines WHERE line IS NOT NULL),
s AS (SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM d),
r AS (SELECT f[1] AS key, f[2] AS subject, try_cast(f[3] AS BIGINT) AS score,
             list_filter(f[4:], lambda x: regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND x >= '0001' AND try_cast(x AS DATE) IS NOT NULL)[1] AS day
      FROM s WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL),
a AS (SELECT *, day IS NOT NULL AND count(DISTINCT key) OVER (PARTITION BY subject, day) >= 5 AS by_day FROM r),
b AS (SELECT *, day IS NOT NULL AND count(DISTINCT key) OVER (PARTITION BY subject, day[:7]) >= 5 AS by_month FROM a WHERE NOT by_day),
c AS (SELECT *, count(DISTINCT key) OVER (PARTITION BY subject) >= 5 AS undated FROM b WHERE NOT by_month)
SELECT subject, day AS period, score FROM a WHERE by_day
UNION ALL SELECT subject, day[:7], score FROM b WHERE by_month
UNION ALL SELECT subject, '', score FROM c WHERE undated
