-- Cheaper offers of safe active bookings with the old booking penalty.
-- with the reference date the latest booked_date.
WITH ref AS (SELECT max(booked_date) AS r FROM confirmed_bookings),
b AS (SELECT DISTINCT ON (booking_id) * FROM confirmed_bookings),
active AS (
  SELECT b.*, CAST(date_diff('day', ref.r, cancel_deadline_date) AS INTEGER) AS days
  FROM b, ref
  WHERE booking_status = 'Confirmed'
    AND (cancellation_type IS NULL OR cancellation_type <> 'NonRefundable')
    AND stay_checkin_date > ref.r AND cancel_deadline_date >= ref.r
),
safe AS (
  SELECT *,
    round_even(100 * CASE
      WHEN cancellation_type = 'Refundable' THEN 0.0
      WHEN cancellation_type = 'PartialRefund' AND days > 0
        THEN booked_net_rate_inr * cancel_penalty_pct * greatest(0.0, 1 - days / 14.0)
      ELSE booked_net_rate_inr * cancel_penalty_pct END, 0) / 100 AS penalty
  FROM active WHERE days >= 2
),
asof_d AS (
  SELECT s.booking_id, max(r.snapshot_date) AS asof_date
  FROM safe s JOIN rate_snapshots r
    ON r.property_id = s.property_id AND r.snapshot_date <= s.stay_checkin_date
  GROUP BY s.booking_id
),
quotes AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM rate_snapshots
  ) QUALIFY row_number() OVER (
    PARTITION BY property_id, supplier_id, standard_room_type, meal_plan, snapshot_date
    ORDER BY captured_at DESC) = 1
),
eqv AS (
  SELECT property_id, supplier_id, standard_room_type, max(equivalence_score) AS e
  FROM room_mapping WHERE upgrade_only_flag = 0
  GROUP BY ALL
),
cand AS (
  SELECT s.booking_id, q.supplier_id AS new_supplier, s.booked_net_rate_inr AS old_cost,
    round_even(100 * (s.booked_net_rate_inr - q.net_rate_inr), 0) / 100 AS savings,
    s.penalty,
    CASE WHEN NOT EXISTS (SELECT 1 FROM eqv WHERE eqv.property_id = s.property_id
                          AND eqv.supplier_id = q.supplier_id
                          AND eqv.standard_room_type = s.standard_room_type) THEN 0.9
         ELSE round_even(1000 * (SELECT e FROM eqv WHERE eqv.property_id = s.property_id
                          AND eqv.supplier_id = q.supplier_id
                          AND eqv.standard_room_type = s.standard_room_type), 0) / 1000 END AS eq,
    q.cancellation_type AS ctype, q.cancel_penalty_pct AS pct, s.days, s.property_id, s.city,
    s.standard_room_type AS room_type, s.meal_plan, s.supplier_id_booked AS old_supplier, q.net_rate_inr AS new_cost
  FROM safe s JOIN asof_d a USING (booking_id)
  JOIN quotes q ON q.property_id = s.property_id AND q.snapshot_date = a.asof_date
    AND q.standard_room_type = s.standard_room_type AND q.meal_plan = s.meal_plan
  WHERE q.availability_flag = 1 AND q.net_rate_inr < s.booked_net_rate_inr
    AND q.supplier_id IS DISTINCT FROM s.supplier_id_booked
    AND (q.cancellation_type IS NULL OR q.cancellation_type <> 'NonRefundable')
)
SELECT booking_id, new_supplier, property_id, city, room_type, meal_plan, old_supplier, old_cost AS old_cost_inr,
  new_cost AS new_cost_inr, savings AS savings_inr, penalty AS estimated_penalty_inr, eq AS equivalence_score,
  ctype AS new_cancellation_type, pct AS new_penalty_pct, days AS days_to_deadline
FROM cand
