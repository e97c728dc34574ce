-- The ten blocks with the highest uplift per week.
SELECT week_start, CAST(rank AS INTEGER) AS rank, block_id, property_id, city,
  rooms_blocked_per_night, expected_revenue_uplift_inr
FROM (SELECT *, row_number() OVER (PARTITION BY week_start
        ORDER BY expected_revenue_uplift_inr DESC, block_id) AS rank FROM demand_block_actions)
WHERE rank <= 10
