-- Upcoming stays per supplier, and what the cheapest other supplier would charge for them.
WITH r AS (SELECT max(booked_date) AS ref FROM confirmed_bookings),
stays AS (
  SELECT DISTINCT ON (booking_id) b.* FROM confirmed_bookings b, r WHERE booking_status = 'Confirmed' AND stay_checkin_date > ref),
latest AS (SELECT property_id, max(snapshot_date) AS snapshot_date FROM rate_snapshots, r WHERE snapshot_date <= ref GROUP BY property_id),
q AS (
  SELECT * FROM rate_snapshots JOIN latest USING (property_id, snapshot_date)
  QUALIFY row_number() OVER (PARTITION BY property_id, supplier_id, standard_room_type, meal_plan ORDER BY captured_at DESC) = 1),
offers AS (SELECT * FROM q WHERE availability_flag = 1 AND net_rate_inr > 0),
found AS (
  SELECT s.booking_id, s.supplier_id_booked, s.booked_net_rate_inr, min(o.net_rate_inr) AS rate
  FROM stays s LEFT JOIN offers o ON o.property_id = s.property_id AND o.standard_room_type = s.standard_room_type
    AND o.meal_plan = s.meal_plan AND o.supplier_id <> s.supplier_id_booked
  GROUP BY ALL)
SELECT supplier_id_booked AS supplier_id, count(*) AS bookings, count(rate) AS replaceable,
  sum(booked_net_rate_inr) AS booked_cost_inr, coalesce(sum(rate - booked_net_rate_inr), 0) AS extra_cost_inr
FROM found GROUP BY supplier_id_booked
