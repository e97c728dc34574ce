-- Days to the current or next city event and its intensity per city-day.
WITH cd AS (SELECT DISTINCT city, date FROM city_demand_signals WHERE city IS NOT NULL AND date IS NOT NULL),
j AS (
  SELECT cd.city, cd.date,
    CASE WHEN e.start_date IS NOT NULL THEN greatest(date_diff('day', cd.date, e.start_date), 0) END AS gap,
    e.demand_intensity AS i
  FROM cd LEFT JOIN events_calendar e ON e.city = cd.city AND e.end_date >= cd.date),
best AS (
  SELECT city, date, min(gap) AS g, arg_max(i, 1000000 * (-gap) + i) AS i FROM j GROUP BY city, date)
SELECT city, date,
  CAST(CASE WHEN g IS NULL OR g >= 999 THEN 999 ELSE g END AS INTEGER) AS days_to_event,
  CAST(CASE WHEN g IS NULL OR g >= 999 THEN 0 ELSE i END AS INTEGER) AS event_demand_intensity
FROM best
