-- FASTA index: per header, length (CR/LF-stripped characters), byte offset after the header,
-- bases and bytes of the contig's first line (each line followed by one newline byte).
WITH l AS (
  SELECT line_id, line, strlen(line) + 1 AS nbytes,
         sum(strlen(line) + 1) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
         length(regexp_replace(line, '[\r\n]+$', '')) AS nchars
  FROM genome_fasta
), h AS (
  SELECT line_id, regexp_extract(line, '^>\s*(\S*)', 1) AS contig, upto AS "offset",
         lead(line_id) OVER (ORDER BY line_id) AS next_id
  FROM l WHERE starts_with(line, '>')
), body AS (
  SELECT h.contig, l.line_id, l.nchars, l.nbytes
  FROM l JOIN h ON l.line_id > h.line_id AND (h.next_id IS NULL OR l.line_id < h.next_id)
  WHERE NOT starts_with(l.line, '>')
)
SELECT h.contig, CAST(coalesce(sum(b.nchars), 0) AS BIGINT) AS length, CAST(h."offset" AS BIGINT) AS "offset",
       CAST(coalesce(arg_min(b.nchars, b.line_id) FILTER (WHERE b.nchars > 0), 0) AS INTEGER) AS linebases,
       CAST(coalesce(arg_min(b.nbytes, b.line_id), 0) AS INTEGER) AS linewidth
FROM h LEFT JOIN body b ON b.contig = h.contig
GROUP BY h.contig, h."offset"
