-- Rows exported per ledger: every stored row, repeats included.
SELECT 'demand_block_actions' AS table_name, count(*) AS rows_exported FROM demand_block_actions
UNION ALL SELECT 'rebooking_evaluations', count(*) FROM rebooking_evaluations
UNION ALL SELECT 'weekly_kpi_summary', count(*) FROM weekly_kpi_summary
