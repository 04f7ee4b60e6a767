-- Per-sample alignment summary over distinct SAM record lines.
WITH rec AS (
  SELECT DISTINCT file, line FROM sam_lines WHERE NOT starts_with(line, '@')
), f AS (
  SELECT file, string_split(line, chr(9)) AS x, regexp_extract(line, '\tRG:Z:([^\t]*)', 1) AS rg FROM rec
), rg AS (
  SELECT file, regexp_extract(line, '\tID:([^\t]*)', 1) AS id, arg_min(regexp_extract(line, '\tSM:([^\t]*)', 1), line_id) AS sm
  FROM sam_lines WHERE starts_with(line, '@RG') GROUP BY 1, 2
), r AS (
  SELECT nullif(rg.sm, '') AS sample, CAST(x[2] AS INTEGER) AS flag, CAST(x[5] AS INTEGER) AS mapq,
         x[3] AS contig, CASE WHEN x[7] = '=' THEN x[3] ELSE x[7] END AS mate_contig, CAST(x[9] AS BIGINT) AS tlen
  FROM f LEFT JOIN rg ON rg.file = f.file AND rg.id = f.rg
)
SELECT sample, count(*) AS total,
  sum(CASE WHEN flag & 4 = 0 THEN 1 ELSE 0 END) AS mapped,
  sum(CASE WHEN flag & 1 <> 0 AND flag & 4 = 0 AND flag & 8 = 0 THEN 1 ELSE 0 END) AS both_mapped,
  sum(CASE WHEN flag & 2 <> 0 THEN 1 ELSE 0 END) AS proper,
  sum(CASE WHEN flag & 4 = 0 AND mapq >= 20 THEN 1 ELSE 0 END) AS mapq20,
  sum(CASE WHEN flag & 256 <> 0 THEN 1 ELSE 0 END) AS secondary,
  sum(CASE WHEN flag & 2048 <> 0 THEN 1 ELSE 0 END) AS supplementary,
  sum(CASE WHEN flag & 1024 <> 0 THEN 1 ELSE 0 END) AS dup_flagged,
  avg(CASE WHEN flag & 64 <> 0 AND flag & 1 <> 0 AND flag & 4 = 0 AND flag & 8 = 0 AND mate_contig = contig
           AND mate_contig <> '*' AND tlen <> 0 THEN abs(tlen) END) AS mean_insert
FROM r GROUP BY sample
