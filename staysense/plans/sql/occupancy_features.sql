-- Occupancy, conversion and velocity per hotel-day with trailing means and lags.
WITH src AS (SELECT DISTINCT * FROM property_daily),
fill AS (SELECT median(booking_requests) AS mr, median(rooms_sold) AS ms FROM src),
d AS (
  SELECT DISTINCT ON (property_id, date) property_id, date, base_inventory_rooms, sold_out_flag,
    coalesce(CAST(booking_requests AS DOUBLE), fill.mr) AS req, coalesce(CAST(rooms_sold AS DOUBLE), fill.ms) AS sold
  FROM property_daily, fill),
f AS (
  SELECT *, CASE WHEN base_inventory_rooms > 0 THEN sold / base_inventory_rooms ELSE 0 END AS occ,
    CASE WHEN req > 0 THEN sold / req ELSE 0 END AS conv
  FROM d)
SELECT property_id, date, occ AS occupancy_rate, conv AS conversion_rate, req AS booking_velocity,
  avg(occ) OVER (PARTITION BY property_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS occupancy_rate_rolling_7,
  avg(occ) OVER (PARTITION BY property_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS occupancy_rate_rolling_14,
  avg(req) OVER (PARTITION BY property_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS booking_velocity_rolling_7,
  avg(conv) OVER (PARTITION BY property_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS conversion_rate_rolling_7,
  lag(occ, 7) OVER (PARTITION BY property_id ORDER BY date) AS occupancy_rate_lag_7,
  lag(occ, 14) OVER (PARTITION BY property_id ORDER BY date) AS occupancy_rate_lag_14,
  lag(sold, 7) OVER (PARTITION BY property_id ORDER BY date) AS rooms_sold_lag_7,
  lag(sold, 14) OVER (PARTITION BY property_id ORDER BY date) AS rooms_sold_lag_14,
  lag(sold, 30) OVER (PARTITION BY property_id ORDER BY date) AS rooms_sold_lag_30,
  sum(sold_out_flag) OVER (PARTITION BY property_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS soldout_freq_30d
FROM f
