-- Contig lengths: bases (white space removed) of the lines after each header.
WITH h AS (
  SELECT line_id, regexp_extract(line, '^>\s*(\S*)', 1) AS contig,
         row_number() OVER (ORDER BY line_id) - 1 AS contig_idx,
         lead(line_id) OVER (ORDER BY line_id) AS next_id
  FROM genome_fasta WHERE starts_with(line, '>')
), body AS (
  SELECT h.contig, length(regexp_replace(g.line, '\s+', '', 'g')) AS n
  FROM genome_fasta g JOIN h ON g.line_id > h.line_id AND (h.next_id IS NULL OR g.line_id < h.next_id)
  WHERE NOT starts_with(g.line, '>')
)
SELECT h.contig, CAST(h.contig_idx AS INTEGER) AS contig_idx, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS length
FROM h LEFT JOIN body b ON b.contig = h.contig
GROUP BY h.contig, h.contig_idx
