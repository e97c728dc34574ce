-- Error measures of stand-in demand forecasts (7-row trailing mean) against 14-rows-ahead targets.
WITH src AS (SELECT DISTINCT * FROM city_demand_signals),
fill AS (SELECT median(city_demand_multiplier) AS m FROM src),
s AS (SELECT DISTINCT ON (city, date) city, date, coalesce(city_demand_multiplier, fill.m) AS v FROM city_demand_signals, fill),
p AS (SELECT lead(v, 14) OVER w AS actual, avg(v) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS predicted
      FROM s WINDOW w AS (PARTITION BY city ORDER BY date)),
q AS (SELECT * FROM p WHERE actual IS NOT NULL)
SELECT round_even(10000 * avg(abs(actual - predicted)), 0) / 10000 AS mae,
  round_even(10000 * sqrt(avg((actual - predicted) ^ 2)), 0) / 10000 AS rmse,
  round_even(10000 * (1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*))), 0) / 10000 AS r2,
  round_even(100 * 100 * avg(abs(actual - predicted) / abs(actual)) FILTER (WHERE actual <> 0), 0) / 100 AS mape
FROM q
