-- Fixed ordinal codes per booking.
WITH b AS (SELECT DISTINCT ON (booking_id) * FROM confirmed_bookings)
SELECT b.booking_id,
  CAST(CASE b.standard_room_type WHEN 'Standard' THEN 1 WHEN 'Deluxe' THEN 2 WHEN 'Suite' THEN 3 ELSE 0 END AS INTEGER) AS room_type_code,
  CAST(CASE b.meal_plan WHEN 'RO' THEN 1 WHEN 'BB' THEN 2 WHEN 'HB' THEN 3 WHEN 'FB' THEN 4 ELSE 0 END AS INTEGER) AS meal_plan_code,
  CAST(CASE b.cancellation_type WHEN 'NonRefundable' THEN 1 WHEN 'PartialRefund' THEN 2 WHEN 'Refundable' THEN 3 ELSE 0 END AS INTEGER) AS cancellation_code,
  CAST(CASE p.city_tier WHEN 'Tier1' THEN 3 WHEN 'Tier2' THEN 2 WHEN 'Tier3' THEN 1 ELSE 0 END AS INTEGER) AS city_tier_code
FROM b LEFT JOIN property_master p USING (property_id)
