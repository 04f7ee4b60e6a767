-- 100 kb windows of every contig, the last one short; an empty contig gets (0, 0).
WITH h AS (
  SELECT line_id, regexp_extract(line, '^>\s*(\S*)', 1) AS contig,
         row_number() OVER (ORDER BY line_id) - 1 AS contig_idx,
         lead(line_id) OVER (ORDER BY line_id) AS next_id
  FROM genome_fasta WHERE starts_with(line, '>')
), c AS (
  SELECT h.contig, h.contig_idx, CAST(coalesce(sum(length(regexp_replace(g.line, '\s+', '', 'g'))), 0) AS BIGINT) AS len
  FROM h LEFT JOIN genome_fasta g
    ON g.line_id > h.line_id AND (h.next_id IS NULL OR g.line_id < h.next_id) AND NOT starts_with(g.line, '>')
  GROUP BY h.contig, h.contig_idx
), w AS (
  SELECT contig, contig_idx, len, unnest(range(0, greatest(len, 1), 100000)) AS start FROM c
)
SELECT CAST(row_number() OVER (ORDER BY contig_idx, start) - 1 AS BIGINT) AS tile_id, contig,
       CAST(contig_idx AS INTEGER) AS contig_idx, CAST(start AS BIGINT) AS start,
       CAST(least(start + 100000, len) AS BIGINT) AS "end"
FROM w
