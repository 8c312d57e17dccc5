-- Enriched records with an integer score in three fixed bands, each by score descending then text.
WITH s AS (SELECT file_path, line_no, list_filter(string_split(line, ','), lambda x: x <> '') AS f
           FROM roster_lines WHERE line IS NOT NULL),
d AS (SELECT f[1] AS key, arg_max(f[2], (file_path, line_no)) AS name FROM s WHERE len(f) >= 2 GROUP BY 1),
r AS (SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS f FROM exam_record_lines WHERE line IS NOT NULL),
j AS (SELECT d.key, d.name, r.f[2] AS f1, r.f[3] AS f2,
             CASE WHEN regexp_full_match(r.f[3], '[+-]?[0-9]+') THEN TRY_CAST(r.f[3] AS BIGINT) END AS score
      FROM r JOIN d ON r.f[1] = d.key WHERE NOT regexp_full_match(d.name, '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')),
b AS (SELECT CAST(CASE WHEN score >= 100 THEN 2 ELSE score // 34 END AS INTEGER) AS band, score, key, name, f1,
             key || ',' || name || ',' || f1 || ',' || f2 AS text
      FROM j WHERE score IS NOT NULL)
SELECT band, row_number() OVER (PARTITION BY band ORDER BY score DESC, text) AS pos, score, key, name, f1 FROM b
