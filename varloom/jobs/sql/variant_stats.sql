-- Per-sample variant summary of distinct gVCF record lines on genome contigs.
WITH hdr AS (
  SELECT file, arg_min(string_split(line, chr(9))[10], line_id) AS sample FROM gvcf_lines
  WHERE starts_with(line, '#CHROM') GROUP BY file
), contigs AS (
  SELECT regexp_extract(line, '^>\s*(\S*)', 1) AS contig FROM genome_fasta WHERE starts_with(line, '>')
), rec AS (
  SELECT DISTINCT file, line FROM gvcf_lines WHERE NOT starts_with(line, '#')
), f AS (
  SELECT hdr.sample, x[1] AS contig, x[4] AS ref,
         list_filter(string_split(x[5], ','), lambda a: a <> '<NON_REF>') AS alts,
         string_split(x[10], ':')[list_position(string_split(x[9], ':'), 'GT')] AS gt
  FROM (SELECT file, string_split(line, chr(9)) AS x FROM rec) r JOIN hdr USING (file)
), v AS (
  SELECT f.*, regexp_split_to_array(gt, '[/|]') AS al FROM f JOIN contigs USING (contig)
  WHERE len(list_filter(regexp_split_to_array(gt, '[/|]'), lambda a: a <> '0' AND a <> '.')) > 0
), s AS (
  SELECT sample, count(*) AS n_variants,
    sum(CASE WHEN len(list_distinct(al)) > 1 THEN 1 ELSE 0 END) AS n_het,
    sum(CASE WHEN len(list_distinct(al)) = 1 AND al[1] <> '0' AND al[1] <> '.' THEN 1 ELSE 0 END) AS n_homalt,
    sum(CASE WHEN len(alts) > 1 THEN 1 ELSE 0 END) AS n_multiallelic,
    sum(CASE WHEN len(alts) = 1 AND length(ref) = 1 AND length(alts[1]) = 1
              AND list_sort([upper(ref), upper(alts[1])]) IN (['A', 'G'], ['C', 'T']) THEN 1 ELSE 0 END) AS ts,
    sum(CASE WHEN len(alts) = 1 AND length(ref) = 1 AND length(alts[1]) = 1
              AND list_sort([upper(ref), upper(alts[1])]) NOT IN (['A', 'G'], ['C', 'T']) THEN 1 ELSE 0 END) AS tv
  FROM v GROUP BY sample
)
SELECT d.sample, coalesce(n_variants, 0) AS n_variants, coalesce(n_het, 0) AS n_het, coalesce(n_homalt, 0) AS n_homalt,
  coalesce(n_multiallelic, 0) AS n_multiallelic, coalesce(ts, 0) AS ts, coalesce(tv, 0) AS tv,
  CASE WHEN coalesce(tv, 0) > 0 THEN ts / tv END AS ts_tv
FROM (SELECT DISTINCT sample FROM hdr) d LEFT JOIN s USING (sample)
