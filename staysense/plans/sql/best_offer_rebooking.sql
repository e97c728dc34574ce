-- Each booking's single best Rebook offer.
SELECT booking_id, new_supplier, savings_inr, net_profit_inr, risk_score, confidence
FROM (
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
    q.cancellation_type AS ctype, q.cancel_penalty_pct AS pct, s.days
  FROM safe s JOIN asof_d a USING (booking_id)
  JOIN quotes q ON q.property_id = s.property_id AND q.snapshot_date = a.asof_date
    AND q.standard_room_type = s.standard_room_type AND q.meal_plan = s.meal_plan
  WHERE q.availability_flag = 1 AND q.net_rate_inr < s.booked_net_rate_inr
    AND q.supplier_id IS DISTINCT FROM s.supplier_id_booked
    AND (q.cancellation_type IS NULL OR q.cancellation_type <> 'NonRefundable')
),
risk AS (
  SELECT c.*,
    CASE WHEN pct IS NULL THEN NULL ELSE
      0.4 * CASE ctype WHEN 'Refundable' THEN 0 WHEN 'PartialRefund' THEN 30
                       WHEN 'NonRefundable' THEN 100 ELSE 50 END
      + 0.3 * least(100 * pct, 100)
      + 0.3 * CASE WHEN days <= 0 THEN 100 WHEN days <= 2 THEN 70 WHEN days <= 7 THEN 30 ELSE 10 END
    END AS cr,
    CASE WHEN sr.supplier_id IS NULL THEN 50.0
         WHEN sr.booking_failure_rate IS NULL OR sr.supplier_cancellation_rate IS NULL
           OR sr.dispute_rate IS NULL THEN NULL ELSE
      least((40 * sr.booking_failure_rate + 30 * sr.supplier_cancellation_rate + 20 * sr.dispute_rate)
            * 100 * CASE WHEN sr.preferred_supplier_flag = 1 THEN 0.6 ELSE 1.0 END, 100) END AS sr_,
    CASE WHEN eq IS NULL THEN NULL ELSE greatest(0, 100 * (1 - eq)) END AS er,
    CASE WHEN days <= 1 THEN 90 WHEN days <= 3 THEN 60 WHEN days <= 7 THEN 30
         WHEN days <= 14 THEN 15 ELSE 5 END AS tr
  FROM cand c LEFT JOIN supplier_reliability sr ON sr.supplier_id = c.new_supplier
),
scored AS (
  SELECT *, 0.4 * cr + 0.3 * sr_ + 0.2 * er + 0.1 * tr AS risk,
    savings - penalty AS net,
    CASE WHEN old_cost > 0 THEN 100 * (savings - penalty) / old_cost ELSE 0 END AS profit
  FROM risk
),
conf AS (
  SELECT *, CASE WHEN risk IS NULL OR profit IS NULL THEN NULL
    ELSE least(greatest(1 - 0.5 * risk / 100 + 0.3 * profit / 100, 0), 1) END AS confid FROM scored
)
SELECT booking_id, new_supplier,
  CAST(savings AS DOUBLE) AS savings_inr,
  CAST(penalty AS DOUBLE) AS estimated_penalty_inr,
  round_even(100 * net, 0) / 100 AS net_profit_inr,
  round_even(100 * risk, 0) / 100 AS risk_score,
  round_even(100 * profit, 0) / 100 AS profit_score,
  round_even(1000 * confid, 0) / 1000 AS confidence,
  CASE WHEN coalesce(savings >= 200 AND net >= 100 AND eq >= 0.8 AND risk <= 50
                     AND days >= 2 AND pct <= 0.2 AND confid >= 0.6, false)
       THEN 'Rebook' ELSE 'Skip' END AS decision
FROM conf
) d
WHERE decision = 'Rebook'
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY net_profit_inr DESC, confidence DESC, new_supplier) = 1
