-- Reads with a trailing run of 10 or more upper-case G removed from bases and qualities.
WITH r AS (
  SELECT file, (line_no - 1) // 4 AS ordinal, count(*) AS n,
    max(CASE WHEN (line_no - 1) % 4 = 0 THEN line END) AS h, max(CASE WHEN (line_no - 1) % 4 = 1 THEN line END) AS s,
    max(CASE WHEN (line_no - 1) % 4 = 2 THEN line END) AS p, max(CASE WHEN (line_no - 1) % 4 = 3 THEN line END) AS q
  FROM fastq_lines GROUP BY 1, 2
), g AS (
  SELECT file, ordinal, s, q, length(s) - length(regexp_replace(s, 'G+$', '')) AS k FROM r
  WHERE n = 4 AND starts_with(h, '@') AND starts_with(p, '+') AND length(s) = length(q)
)
SELECT file, CAST(ordinal AS BIGINT) AS ordinal,
  CASE WHEN k >= 10 THEN substr(s, 1, length(s) - k) ELSE s END AS seq,
  CASE WHEN k >= 10 THEN substr(q, 1, length(q) - k) ELSE q END AS qual,
  CAST(CASE WHEN k >= 10 THEN k ELSE 0 END AS INTEGER) AS trimmed
FROM g
