-- Sell-out feature rows per hotel-day: occupancy, calendar, event proximity and the hotel's tier.
WITH src AS (SELECT DISTINCT * FROM property_daily),
fill AS (SELECT median(rooms_sold) AS ms FROM src),
d AS (
  SELECT DISTINCT ON (property_id, date) property_id, city, date, base_inventory_rooms, sold_out_flag,
    coalesce(CAST(rooms_sold AS DOUBLE), fill.ms) AS sold
  FROM property_daily, fill),
f AS (
  SELECT property_id, city, date,
    CASE WHEN base_inventory_rooms > 0 THEN sold / base_inventory_rooms ELSE 0 END AS occupancy_rate,
    sum(sold_out_flag) OVER (PARTITION BY property_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
      AS soldout_freq_30d
  FROM d),
cd AS (SELECT DISTINCT city, date FROM d WHERE city IS NOT NULL AND date IS NOT NULL),
ej AS (
  SELECT cd.city, cd.date,
    CASE WHEN e.start_date IS NOT NULL THEN greatest(date_diff('day', cd.date, e.start_date), 0) END AS gap,
    e.demand_intensity AS i
  FROM cd LEFT JOIN events_calendar e ON e.city = cd.city AND e.end_date >= cd.date),
eb AS (SELECT city, date, min(gap) AS g, arg_max(i, 1000000 * (-gap) + i) AS i FROM ej GROUP BY city, date),
prox AS (
  SELECT city, date,
    CAST(CASE WHEN g IS NULL OR g >= 999 THEN 999 ELSE g END AS INTEGER) AS days_to_event,
    CAST(CASE WHEN g IS NULL OR g >= 999 THEN 0 ELSE i END AS INTEGER) AS event_demand_intensity
  FROM eb)
SELECT f.property_id, f.date, f.occupancy_rate, f.soldout_freq_30d,
  CAST(isodow(f.date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN isodow(f.date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  prox.days_to_event, prox.event_demand_intensity,
  CAST(CASE pm.city_tier WHEN 'Tier1' THEN 3 WHEN 'Tier2' THEN 2 WHEN 'Tier3' THEN 1 ELSE 0 END AS INTEGER) AS city_tier_encoded
FROM f LEFT JOIN prox USING (city, date) LEFT JOIN property_master pm USING (property_id)
