-- Available quotes of each block's supplier inside the block dates.
WITH q AS (SELECT DISTINCT * FROM rate_snapshots WHERE availability_flag = 1)
SELECT b.block_id, count(q.snapshot_date) AS available_quotes, count(DISTINCT q.snapshot_date) AS available_dates,
  min(q.net_rate_inr) AS min_rate_inr
FROM demand_block_actions b LEFT JOIN q ON q.property_id = b.property_id AND q.supplier_id = b.supplier_id
  AND q.snapshot_date BETWEEN b.block_start_date AND b.block_end_date
GROUP BY b.block_id
