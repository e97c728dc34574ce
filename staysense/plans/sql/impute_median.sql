-- Exact medians and null counts of numeric columns with nulls.
WITH d AS (SELECT DISTINCT * FROM property_daily),
c AS (SELECT DISTINCT * FROM city_demand_signals),
r AS (SELECT DISTINCT * FROM rate_snapshots),
l AS (
  SELECT 'property_daily' AS table_name, 'base_inventory_rooms' AS column_name, CAST(base_inventory_rooms AS DOUBLE) AS v FROM d
  UNION ALL SELECT 'property_daily', 'booking_requests', booking_requests FROM d
  UNION ALL SELECT 'property_daily', 'rooms_sold', rooms_sold FROM d
  UNION ALL SELECT 'property_daily', 'sold_out_flag', sold_out_flag FROM d
  UNION ALL SELECT 'city_demand_signals', 'seasonality', seasonality FROM c
  UNION ALL SELECT 'city_demand_signals', 'weekend_multiplier', weekend_multiplier FROM c
  UNION ALL SELECT 'city_demand_signals', 'event_multiplier', event_multiplier FROM c
  UNION ALL SELECT 'city_demand_signals', 'city_demand_multiplier', city_demand_multiplier FROM c
  UNION ALL SELECT 'rate_snapshots', 'net_rate_inr', net_rate_inr FROM r
  UNION ALL SELECT 'rate_snapshots', 'availability_flag', availability_flag FROM r
  UNION ALL SELECT 'rate_snapshots', 'cancel_penalty_pct', cancel_penalty_pct FROM r
  UNION ALL SELECT 'rate_snapshots', 'cancel_deadline_days', cancel_deadline_days FROM r)
SELECT table_name, column_name, median(v) AS median_value, count(*) FILTER (WHERE v IS NULL) AS filled
FROM l GROUP BY ALL HAVING count(*) FILTER (WHERE v IS NULL) > 0
