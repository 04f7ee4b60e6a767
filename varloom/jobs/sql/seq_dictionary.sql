-- Sequence dictionary: length and MD5 of each contig's concatenated, white-space-free sequence.
WITH h AS (
  SELECT line_id, regexp_extract(line, '^>\s*(\S*)', 1) AS contig,
         row_number() OVER (ORDER BY line_id) - 1 AS contig_idx,
         lead(line_id) OVER (ORDER BY line_id) AS next_id
  FROM genome_fasta WHERE starts_with(line, '>')
), body AS (
  SELECT h.contig, g.line_id, regexp_replace(g.line, '\s+', '', 'g') AS bases
  FROM genome_fasta g JOIN h ON g.line_id > h.line_id AND (h.next_id IS NULL OR g.line_id < h.next_id)
  WHERE NOT starts_with(g.line, '>')
), seqs AS (
  SELECT contig, string_agg(bases, '' ORDER BY line_id) AS s FROM body GROUP BY contig
)
SELECT h.contig, CAST(h.contig_idx AS INTEGER) AS contig_idx,
       CAST(length(coalesce(s.s, '')) AS BIGINT) AS length, md5(coalesce(s.s, '')) AS md5
FROM h LEFT JOIN seqs s ON s.contig = h.contig
