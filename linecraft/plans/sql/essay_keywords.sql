-- The ten words of each essay file with the greatest count times ln(files / files that hold the word).
WITH w AS (SELECT file_path, lower(unnest(regexp_extract_all(line, '[\p{L}\p{M}]+'))) AS word FROM essay_lines WHERE line IS NOT NULL),
c AS (SELECT file_path, word, count(*) AS cnt FROM w GROUP BY ALL),
n AS (SELECT word, count(*) AS n, (SELECT count(DISTINCT file_path) FROM essay_lines) AS files FROM c GROUP BY 1),
x AS (SELECT file_path, word, cnt, round(cnt * ln(files / n), 6) AS weight FROM c JOIN n USING (word) WHERE n < files),
p AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY weight DESC, word) AS pos FROM x)
SELECT file_path, pos::INT AS pos, word, cnt, weight FROM p WHERE pos <= 10
