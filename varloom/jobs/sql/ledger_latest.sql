-- Current row per work unit: latest committed attempt, else the latest started one.
SELECT sample, stage, contig, start, "end",
  arg_max(window_kb, (committed_at IS NOT NULL, committed_at, attempt, entry_id)) AS window_kb,
  arg_max(output, (committed_at IS NOT NULL, committed_at, attempt, entry_id)) AS output,
  arg_max(committed_at, (committed_at IS NOT NULL, committed_at, attempt, entry_id)) AS committed_at,
  arg_max(attempt, (committed_at IS NOT NULL, committed_at, attempt, entry_id)) AS attempt,
  CASE WHEN max(committed_at) IS NOT NULL THEN 'committed' ELSE 'started' END AS status
FROM unit_ledger GROUP BY sample, stage, contig, start, "end"
