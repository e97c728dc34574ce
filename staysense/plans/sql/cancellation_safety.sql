-- Penalty and safety of cancelling each active booking on the latest booked_date.
WITH ref AS (SELECT max(booked_date) AS r FROM confirmed_bookings),
b AS (SELECT DISTINCT ON (booking_id) * FROM confirmed_bookings),
a AS (
  SELECT b.*, CAST(date_diff('day', ref.r, cancel_deadline_date) AS INTEGER) AS days FROM b, ref
  WHERE booking_status = 'Confirmed' AND (cancellation_type IS NULL OR cancellation_type <> 'NonRefundable')
    AND stay_checkin_date > ref.r AND cancel_deadline_date >= ref.r)
SELECT booking_id, days AS days_to_deadline,
  round_even(100 * CASE WHEN cancellation_type = 'Refundable' THEN 0.0
    WHEN cancellation_type = 'PartialRefund' AND days > 0
      THEN booked_net_rate_inr * cancel_penalty_pct * greatest(0.0, 1 - days / 14.0)
    ELSE booked_net_rate_inr * cancel_penalty_pct END, 0) / 100 AS penalty_inr,
  days >= 2 AND (cancellation_type IS NULL OR cancellation_type <> 'NonRefundable') AS is_safe
FROM a
