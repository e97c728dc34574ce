-- Bookings open to rebooking on the latest booked_date.
WITH ref AS (SELECT max(booked_date) AS r FROM confirmed_bookings),
b AS (SELECT DISTINCT ON (booking_id) * FROM confirmed_bookings)
SELECT booking_id, property_id, supplier_id_booked, standard_room_type, meal_plan,
  stay_checkin_date, cancel_deadline_date, booked_net_rate_inr, cancellation_type,
  CAST(date_diff('day', ref.r, cancel_deadline_date) AS INTEGER) AS days_to_deadline
FROM b, ref
WHERE booking_status = 'Confirmed'
  AND (cancellation_type IS NULL OR cancellation_type <> 'NonRefundable')
  AND stay_checkin_date > ref.r AND cancel_deadline_date >= ref.r
