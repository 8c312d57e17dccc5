-- Every score line classified as ok, field_count, bad_number or null.
WITH s AS (
  SELECT line_id, line, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM score_lines),
c AS (
  SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields,
         CASE WHEN line IS NULL THEN 'null' WHEN len(f) <> 2 THEN 'field_count'
              WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_number'
              ELSE 'ok' END AS status, f
  FROM s)
SELECT line_id, n_fields, status, CASE WHEN status = 'ok' THEN TRY_CAST(f[2] AS BIGINT) END AS sort_key FROM c
