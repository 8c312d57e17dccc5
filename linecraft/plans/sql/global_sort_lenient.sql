-- Score lines with a valid integer score, sorted descending; malformed scores are set aside.
WITH s AS (
  SELECT line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines WHERE line IS NOT NULL),
kept AS (SELECT TRY_CAST(f[2] AS BIGINT) AS sort_key, line FROM s
             WHERE len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
SELECT row_number() OVER (ORDER BY sort_key DESC, line) AS pos, sort_key, line FROM kept
