-- Rooms on the books per city and night, 60 to 0 days before arrival, and for the night 364 days earlier.
WITH b AS (SELECT DISTINCT * FROM confirmed_bookings),
stays AS (
  SELECT city, booked_date, CAST(unnest(generate_series(stay_checkin_date, stay_checkout_date - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM b WHERE booking_status = 'Confirmed' AND stay_checkout_date > stay_checkin_date),
days AS (SELECT unnest([60, 30, 14, 7, 0]) AS days_before),
c AS (
  SELECT city, night, days_before, count(*) FILTER (booked_date <= night - days_before) AS rooms_booked
  FROM stays CROSS JOIN days GROUP BY city, night, days_before)
SELECT c.city, c.night, c.days_before, c.rooms_booked, coalesce(y.rooms_booked, 0) AS rooms_last_year
FROM c LEFT JOIN c y ON y.city = c.city AND y.days_before = c.days_before AND y.night = c.night - 364
WHERE c.night - c.days_before <= (SELECT max(booked_date) FROM confirmed_bookings)
