-- Per-row errors of stand-in demand forecasts.
WITH src AS (SELECT DISTINCT * FROM city_demand_signals),
fill AS (SELECT median(city_demand_multiplier) AS m FROM src),
s AS (SELECT DISTINCT ON (city, date) city, date, coalesce(city_demand_multiplier, fill.m) AS v FROM city_demand_signals, fill),
p AS (SELECT city, date, lead(v, 14) OVER w AS actual, avg(v) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS predicted
      FROM s WINDOW w AS (PARTITION BY city ORDER BY date))
SELECT city, date, actual, predicted, actual - predicted AS error, abs(actual - predicted) AS abs_error,
  CASE WHEN actual = 0 THEN 0 ELSE round_even(100 * (100 * (actual - predicted) / actual), 0) / 100 END AS pct_error
FROM p WHERE actual IS NOT NULL
