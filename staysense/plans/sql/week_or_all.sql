-- Block ledger rows of the week of 2026-02-16, or every row if it has none.
SELECT block_id, week_start, property_id, block_start_date, rooms_blocked_per_night, expected_revenue_uplift_inr
FROM demand_block_actions
WHERE week_start = DATE '2026-02-16'
   OR NOT EXISTS (SELECT 1 FROM demand_block_actions WHERE week_start = DATE '2026-02-16')
