-- Ledger rows per block start date that is not a Monday, and the ledger's row count
-- (nothing is deleted).
WITH wanted AS (
  SELECT DISTINCT block_start_date FROM demand_block_actions
  WHERE block_start_date IS NOT NULL AND isodow(block_start_date) <> 1)
SELECT w.block_start_date,
  (SELECT count(*) FROM demand_block_actions d WHERE d.block_start_date = w.block_start_date) AS matched,
  (SELECT count(*) FROM demand_block_actions) AS remaining
FROM wanted w
