-- Demand feature rows per city-day: filled signals, calendar, events, weekly requests,
-- multiplier lags and trailing means, and the city's tier.
WITH ssrc AS (SELECT DISTINCT * FROM city_demand_signals),
sfill AS (SELECT median(city_demand_multiplier) AS m, median(seasonality) AS s FROM ssrc),
sig AS (
  SELECT DISTINCT ON (city, date) city, date, coalesce(city_demand_multiplier, sfill.m) AS v,
    coalesce(seasonality, sfill.s) AS seasonality
  FROM city_demand_signals, sfill),
cd AS (SELECT DISTINCT city, date FROM sig WHERE city IS NOT NULL AND date IS NOT NULL),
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
  FROM eb),
wk AS (SELECT DISTINCT ON (city, week_start) city, week_start, total_requests FROM weekly_demand_bycity),
wl AS (
  SELECT sig.city, sig.date,
    lag(wk.total_requests) OVER (PARTITION BY sig.city ORDER BY sig.date) AS total_requests_lag_7
  FROM sig LEFT JOIN wk ON wk.city = sig.city AND wk.week_start = CAST(date_trunc('week', sig.date) AS DATE)),
tier AS (
  SELECT city, CAST(CASE city_tier WHEN 'Tier1' THEN 3 WHEN 'Tier2' THEN 2 WHEN 'Tier3' THEN 1 ELSE 0 END AS INTEGER) AS t
  FROM property_master QUALIFY row_number() OVER (PARTITION BY city ORDER BY property_id) = 1),
f AS (
  SELECT city, date, v AS city_demand_multiplier, seasonality,
    lag(v, 7) OVER w AS city_demand_multiplier_lag_7,
    lag(v, 30) OVER w AS city_demand_multiplier_lag_30,
    avg(v) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS city_demand_multiplier_rolling_7,
    avg(v) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS city_demand_multiplier_rolling_30
  FROM sig WINDOW w AS (PARTITION BY city ORDER BY date))
SELECT f.*, CAST(isodow(f.date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN isodow(f.date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  prox.days_to_event, prox.event_demand_intensity, wl.total_requests_lag_7, coalesce(tier.t, 0) AS city_tier_encoded
FROM f LEFT JOIN prox USING (city, date) LEFT JOIN wl USING (city, date) LEFT JOIN tier USING (city)
