-- Per hotel from 2026-01-01: days, occupancy, spikes and sold-out days.
WITH d AS (SELECT DISTINCT ON (property_id, date) * FROM property_daily WHERE date >= DATE '2026-01-01'),
m AS (SELECT *, avg(booking_requests) OVER (PARTITION BY property_id) AS mr FROM d)
SELECT property_id, count(*) AS days,
  avg(CASE WHEN base_inventory_rooms > 0 THEN rooms_sold / base_inventory_rooms WHEN rooms_sold IS NOT NULL THEN 0 END) AS avg_occupancy,
  count(*) FILTER (WHERE booking_requests > 1.3 * mr) AS spike_days,
  count(*) FILTER (WHERE sold_out_flag = 1) AS sold_out_days,
  count(*) FILTER (WHERE sold_out_flag = 1) / count(*) AS sold_out_share
FROM m GROUP BY property_id
