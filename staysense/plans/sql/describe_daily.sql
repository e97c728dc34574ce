-- Summary statistics of the numeric daily columns.
WITH l AS (
  SELECT 'base_inventory_rooms' AS column_name, CAST(base_inventory_rooms AS DOUBLE) AS v FROM property_daily
  UNION ALL SELECT 'booking_requests', booking_requests FROM property_daily
  UNION ALL SELECT 'rooms_sold', rooms_sold FROM property_daily
  UNION ALL SELECT 'sold_out_flag', sold_out_flag FROM property_daily)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY column_name
