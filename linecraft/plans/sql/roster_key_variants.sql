-- Join keys that become the same number once leading spaces and zeros are removed, with line counts per variant.
WITH l AS (SELECT split_part(line, ',', 1) AS key, count(*) AS n FROM roster_lines
           WHERE line IS NOT NULL AND NOT (line <> '' AND rtrim(line, ',') = '') GROUP BY 1),
     r AS (SELECT split_part(line, ',', 1) AS key, count(*) AS n FROM exam_record_lines
           WHERE line IS NOT NULL AND NOT (line <> '' AND rtrim(line, ',') = '') GROUP BY 1),
k AS (SELECT ltrim(coalesce(l.key, r.key), ' 0') AS number, coalesce(l.key, r.key) AS key,
             coalesce(l.n, 0) AS n_roster, coalesce(r.n, 0) AS n_records
      FROM l FULL OUTER JOIN r ON l.key = r.key)
SELECT number, key, n_roster, n_records FROM k
WHERE number <> '' AND number IN (SELECT number FROM k WHERE number <> '' GROUP BY number HAVING count(*) >= 2)
