-- Highest event intensity per city overlapping the block from 2026-02-16, events moved to 2026.
WITH ev AS (
  SELECT DISTINCT city, demand_intensity,
    make_date(2026, month(start_date), CASE WHEN month(start_date) = 2 AND day(start_date) = 29 THEN 28 ELSE day(start_date) END) AS s,
    make_date(2026, month(end_date), CASE WHEN month(end_date) = 2 AND day(end_date) = 29 THEN 28 ELSE day(end_date) END) AS e
  FROM events_calendar),
hit AS (SELECT city, max(demand_intensity) AS i FROM ev
        WHERE e >= s AND s <= DATE '2026-02-22' AND e >= DATE '2026-02-16' GROUP BY city)
SELECT c.city, CAST(coalesce(h.i, 0) AS INTEGER) AS event_intensity
FROM (SELECT DISTINCT city FROM property_master WHERE city IS NOT NULL) c LEFT JOIN hit h USING (city)
