-- Four-line FASTQ records per file; malformed records left out.
WITH r AS (
  SELECT file, (line_no - 1) // 4 AS ordinal, count(*) AS n,
    max(CASE WHEN (line_no - 1) % 4 = 0 THEN line END) AS h, max(CASE WHEN (line_no - 1) % 4 = 1 THEN line END) AS s,
    max(CASE WHEN (line_no - 1) % 4 = 2 THEN line END) AS p, max(CASE WHEN (line_no - 1) % 4 = 3 THEN line END) AS q
  FROM fastq_lines GROUP BY 1, 2
)
SELECT file, CAST(ordinal AS BIGINT) AS ordinal, regexp_extract(substr(h, 2), '^([^ ]*)', 1) AS name,
       CASE WHEN contains(substr(h, 2), ' ') THEN regexp_extract(substr(h, 2), '^[^ ]* (.*)$', 1) END AS comment,
       s AS seq, q AS qual
FROM r
WHERE n = 4 AND starts_with(h, '@') AND starts_with(p, '+') AND length(s) = length(q)
