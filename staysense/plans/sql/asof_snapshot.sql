-- Each booking's hotel's latest scrape date on or before check-in.
WITH b AS (SELECT DISTINCT ON (booking_id) booking_id, property_id, stay_checkin_date FROM confirmed_bookings)
SELECT b.booking_id, b.property_id,
  (SELECT max(r.snapshot_date) FROM rate_snapshots r
   WHERE r.property_id = b.property_id AND r.snapshot_date <= b.stay_checkin_date) AS asof_date
FROM b
