-- Distinct SAM record lines with MAPQ >= 20, judged per record.
WITH rec AS (
  SELECT DISTINCT file, line FROM sam_lines WHERE NOT starts_with(line, '@')
), f AS (
  SELECT file, string_split(line, chr(9)) AS x, regexp_extract(line, '\tRG:Z:([^\t]*)', 1) AS rg FROM rec
), rg AS (
  SELECT file, regexp_extract(line, '\tID:([^\t]*)', 1) AS id, arg_min(regexp_extract(line, '\tSM:([^\t]*)', 1), line_id) AS sm
  FROM sam_lines WHERE starts_with(line, '@RG') GROUP BY 1, 2
)
SELECT f.file, x[1] AS name, CAST(x[2] AS INTEGER) AS flag, nullif(rg.sm, '') AS sample,
       CASE WHEN x[3] = '*' THEN NULL ELSE x[3] END AS contig,
       CASE WHEN CAST(x[4] AS BIGINT) = 0 THEN NULL ELSE CAST(x[4] AS BIGINT) - 1 END AS pos,
       CAST(x[5] AS INTEGER) AS mapq
FROM f LEFT JOIN rg ON rg.file = f.file AND rg.id = f.rg
WHERE CAST(x[5] AS INTEGER) >= 20
