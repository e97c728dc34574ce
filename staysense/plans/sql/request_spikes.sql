-- Days with more than 1.3 times the mean requests of the hotel's known days among the seven dates before.
WITH d AS (SELECT DISTINCT property_id, date, city, booking_requests FROM property_daily),
p AS (
  SELECT d.property_id, d.date, d.city, d.booking_requests,
    (SELECT count(e.booking_requests) FROM d e WHERE e.property_id = d.property_id AND e.date BETWEEN d.date - 7 AND d.date - 1) AS days_known,
    (SELECT sum(e.booking_requests) FROM d e WHERE e.property_id = d.property_id AND e.date BETWEEN d.date - 7 AND d.date - 1) AS total
  FROM d)
SELECT property_id, date, city, booking_requests, days_known, total / days_known AS mean_requests
FROM p WHERE 10 * booking_requests * days_known > 13 * total
