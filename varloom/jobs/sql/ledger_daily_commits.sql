-- Units first committed per stage and calendar day.
WITH firsts AS (
  SELECT stage, min(committed_at) AS t FROM unit_ledger WHERE committed_at IS NOT NULL
  GROUP BY sample, stage, contig, start, "end"
)
SELECT stage, CAST(t AS DATE) AS day, count(*) AS units FROM firsts GROUP BY 1, 2
