-- One row per token of each essay line with its 1-based position.
WITH lines AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM essay_lines WHERE line IS NOT NULL)
SELECT line_id, CAST(i AS INTEGER) AS token_no, words[i] AS word
FROM lines, range(1, len(words) + 1) AS r(i)
