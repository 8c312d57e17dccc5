-- Essay token counts with each word's line number in the output sorted by word.
WITH lines AS (SELECT line FROM essay_lines WHERE line IS NOT NULL),
tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines),
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
SELECT row_number() OVER (ORDER BY word) AS pos, word, cnt FROM counts
