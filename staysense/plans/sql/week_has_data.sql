-- Whether each Monday from 2025-09-29 to 2026-03-30 has ledger results.
WITH w AS (SELECT CAST(unnest(generate_series(DATE '2025-09-29', DATE '2026-03-30', INTERVAL 7 DAY)) AS DATE) AS week_start),
s AS (SELECT week_start FROM weekly_kpi_summary UNION SELECT week_start FROM demand_block_actions)
SELECT w.week_start, w.week_start IN (SELECT week_start FROM s WHERE week_start IS NOT NULL) AS has_data FROM w
