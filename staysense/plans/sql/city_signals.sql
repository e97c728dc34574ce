-- Daily demand for the five first city names.
WITH c AS (SELECT DISTINCT city FROM city_demand_signals WHERE city IS NOT NULL ORDER BY city LIMIT 5)
SELECT DISTINCT ON (city, date) city, date, city_demand_multiplier, seasonality, weekend_multiplier, event_multiplier
FROM city_demand_signals WHERE city IN (SELECT city FROM c)
