-- Essay token counts kept apart per folder after /landing/essay/.
WITH lines AS (
  SELECT split_part(split_part(file_path, '/landing/essay/', 2), '/', 1) AS folder, line
  FROM essay_lines WHERE line IS NOT NULL),
tokens AS (
  SELECT folder, unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines)
SELECT folder, word, count(*) AS cnt FROM tokens GROUP BY folder, word
