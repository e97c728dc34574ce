-- The demand multiplier 14 rows ahead per city.
WITH src AS (SELECT DISTINCT * FROM city_demand_signals),
fill AS (SELECT median(city_demand_multiplier) AS m FROM src),
s AS (SELECT DISTINCT ON (city, date) city, date, coalesce(city_demand_multiplier, fill.m) AS v FROM city_demand_signals, fill),
l AS (SELECT city, date, lead(v, 14) OVER (PARTITION BY city ORDER BY date) AS target FROM s)
SELECT * FROM l WHERE target IS NOT NULL
