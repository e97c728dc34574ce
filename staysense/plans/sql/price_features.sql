-- Price feature rows per quote series and day: rate history, calendar, events,
-- supplier reliability, median-filled city signals and hotel attributes.
WITH rsrc AS (SELECT DISTINCT * FROM rate_snapshots),
rfill AS (SELECT median(net_rate_inr) AS m FROM rsrc),
q AS (
  SELECT property_id, supplier_id, standard_room_type, meal_plan, city, snapshot_date AS date,
    coalesce(net_rate_inr, rfill.m) AS r
  FROM rsrc, rfill
  QUALIFY row_number() OVER (PARTITION BY property_id, supplier_id, standard_room_type, meal_plan, snapshot_date
                             ORDER BY captured_at DESC) = 1),
ph AS (
  SELECT *, avg(r) OVER (PARTITION BY property_id, supplier_id, standard_room_type, meal_plan ORDER BY date
                         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS net_rate_rolling_7
  FROM q),
ssrc AS (SELECT DISTINCT * FROM city_demand_signals),
sfill AS (SELECT median(city_demand_multiplier) AS m FROM ssrc),
sig AS (
  SELECT DISTINCT ON (city, date) city, date, coalesce(city_demand_multiplier, sfill.m) AS city_demand_multiplier
  FROM city_demand_signals, sfill),
cd AS (SELECT DISTINCT city, date FROM ph WHERE city IS NOT NULL AND date IS NOT NULL),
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
SELECT ph.property_id, ph.supplier_id, ph.standard_room_type, ph.meal_plan, ph.date, ph.net_rate_rolling_7,
  s.booking_failure_rate AS supplier_failure_rate, CAST(s.preferred_supplier_flag AS INTEGER) AS supplier_preferred,
  sig.city_demand_multiplier, pm.star_rating, CAST(CASE pm.city_tier WHEN 'Tier1' THEN 3 WHEN 'Tier2' THEN 2 WHEN 'Tier3' THEN 1 ELSE 0 END AS INTEGER) AS city_tier_encoded,
  CAST(CASE ph.standard_room_type WHEN 'Standard' THEN 1 WHEN 'Deluxe' THEN 2 WHEN 'Suite' THEN 3 ELSE 0 END AS INTEGER)
    AS room_type_encoded,
  CAST(CASE ph.meal_plan WHEN 'RO' THEN 1 WHEN 'BB' THEN 2 WHEN 'HB' THEN 3 WHEN 'FB' THEN 4 ELSE 0 END AS INTEGER)
    AS meal_plan_encoded,
  prox.days_to_event
FROM ph LEFT JOIN prox USING (city, date) LEFT JOIN supplier_reliability s USING (supplier_id)
LEFT JOIN sig USING (city, date) LEFT JOIN property_master pm USING (property_id)
