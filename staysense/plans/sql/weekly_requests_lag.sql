-- Each city-day's Monday-week requests, shifted one row back per city.
WITH cd AS (SELECT DISTINCT city, date FROM city_demand_signals),
wk AS (SELECT DISTINCT ON (city, week_start) city, week_start, total_requests FROM weekly_demand_bycity),
j AS (SELECT cd.city, cd.date, wk.total_requests AS t FROM cd
      LEFT JOIN wk ON wk.city = cd.city AND wk.week_start = CAST(date_trunc('week', cd.date) AS DATE))
SELECT city, date, lag(t) OVER (PARTITION BY city ORDER BY date) AS total_requests_lag_7 FROM j
