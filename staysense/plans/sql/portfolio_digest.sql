-- One-row digest of the week of 2026-02-16 and the portfolio.
SELECT
  (SELECT count(*) FROM demand_block_actions WHERE week_start = DATE '2026-02-16') AS blocks,
  (SELECT coalesce(sum(rooms_blocked_per_night), 0) FROM demand_block_actions WHERE week_start = DATE '2026-02-16') AS rooms,
  (SELECT coalesce(CAST(sum(CAST(expected_revenue_uplift_inr AS DECIMAL(38,2))) AS DOUBLE), 0)
     FROM demand_block_actions WHERE week_start = DATE '2026-02-16') AS uplift_inr,
  (SELECT count(*) FROM rebooking_evaluations WHERE eval_week = DATE '2026-02-16' AND lower(trim(decision)) = 'rebook') AS rebook_rows,
  (SELECT count(*) FROM rebooking_evaluations WHERE eval_week = DATE '2026-02-16' AND lower(trim(decision)) = 'skip') AS skip_rows,
  (SELECT count(*) FROM property_master) AS hotels,
  (SELECT count(DISTINCT city) FROM property_master) AS cities,
  (SELECT count(*) FROM supplier_reliability) AS suppliers,
  (SELECT supplier_id FROM supplier_reliability WHERE booking_failure_rate IS NOT NULL
   ORDER BY booking_failure_rate, supplier_id LIMIT 1) AS most_reliable_supplier
