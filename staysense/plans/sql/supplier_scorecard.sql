-- Supplier reliability beside how often and how nearly each supplier offers the lowest comparable rate.
WITH q AS (
  SELECT * FROM rate_snapshots
  QUALIFY row_number() OVER (PARTITION BY property_id, supplier_id, standard_room_type, meal_plan, snapshot_date
                             ORDER BY captured_at DESC) = 1),
m AS (
  SELECT supplier_id, net_rate_inr AS rate, min(net_rate_inr) OVER w AS lowest, count(*) OVER w AS rivals
  FROM q WHERE availability_flag = 1 AND net_rate_inr > 0
  WINDOW w AS (PARTITION BY property_id, standard_room_type, meal_plan, snapshot_date)),
s AS (
  SELECT supplier_id, count(*) AS quotes, 100.0 * count(*) FILTER (rate = lowest) / count(*) AS cheapest_pct,
    avg(100 * (rate - lowest) / lowest) AS avg_gap_pct
  FROM m WHERE rivals >= 2 GROUP BY supplier_id),
ids AS (SELECT supplier_id FROM supplier_reliability UNION SELECT supplier_id FROM rate_snapshots)
SELECT supplier_id, r.booking_failure_rate AS supplier_failure_rate, r.supplier_cancellation_rate AS supplier_cancel_rate,
  r.dispute_rate, r.avg_confirmation_time_mins, r.preferred_supplier_flag AS supplier_preferred,
  coalesce(s.quotes, 0) AS quotes, s.cheapest_pct, s.avg_gap_pct
FROM ids LEFT JOIN supplier_reliability r USING (supplier_id) LEFT JOIN s USING (supplier_id)
