-- Event intensity by city and type with subtotals.
SELECT CASE grouping(city, event_type) WHEN 0 THEN 'type' WHEN 1 THEN 'city' ELSE 'all' END AS level,
  city, event_type, count(*) AS events, sum(demand_intensity) AS total_intensity
FROM events_calendar GROUP BY ROLLUP (city, event_type)
