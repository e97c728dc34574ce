-- Rate lags, trailing means and volatility per quote series.
WITH src AS (SELECT DISTINCT * FROM rate_snapshots),
fill AS (SELECT median(net_rate_inr) AS m FROM src),
q AS (
  SELECT property_id, supplier_id, standard_room_type, meal_plan, snapshot_date AS date,
    coalesce(net_rate_inr, fill.m) AS r
  FROM src, fill
  QUALIFY row_number() OVER (PARTITION BY property_id, supplier_id, standard_room_type, meal_plan, snapshot_date
                             ORDER BY captured_at DESC) = 1)
SELECT property_id, supplier_id, standard_room_type, meal_plan, date, r AS net_rate_inr,
  lag(r, 7) OVER w AS net_rate_lag_7, lag(r, 14) OVER w AS net_rate_lag_14,
  avg(r) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS net_rate_rolling_7,
  avg(r) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS net_rate_rolling_14,
  stddev_samp(r) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS price_volatility_7d
FROM q
WINDOW w AS (PARTITION BY property_id, supplier_id, standard_room_type, meal_plan ORDER BY date)
