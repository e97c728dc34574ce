-- Every booking with the supplier and cost of its latest move that still holds.
WITH final AS (
  SELECT * FROM rebooking_executions
  QUALIFY row_number() OVER (PARTITION BY rebooking_eval_id ORDER BY executed_at DESC, execution_id DESC) = 1),
moves AS (
  SELECT e.booking_id, e.new_supplier, coalesce(f.final_cost_inr, e.new_cost_inr) AS cost
  FROM final f JOIN rebooking_evaluations e USING (rebooking_eval_id) WHERE f.moved_flag = 1
  QUALIFY row_number() OVER (PARTITION BY e.booking_id ORDER BY f.executed_at DESC, f.execution_id DESC) = 1),
b AS (SELECT DISTINCT ON (booking_id) * FROM confirmed_bookings)
SELECT b.* REPLACE (
  CASE WHEN m.booking_id IS NULL THEN b.supplier_id_booked ELSE m.new_supplier END AS supplier_id_booked,
  CASE WHEN m.booking_id IS NULL THEN b.booked_net_rate_inr ELSE m.cost END AS booked_net_rate_inr)
FROM b LEFT JOIN moves m USING (booking_id)
