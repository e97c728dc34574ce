-- Portfolio occupancy on the latest date.
WITH r AS (SELECT max(date) AS as_of FROM property_daily),
d AS (SELECT DISTINCT ON (property_id, date) * FROM property_daily WHERE date = (SELECT as_of FROM r))
SELECT (SELECT as_of FROM r) AS as_of, count(DISTINCT property_id) AS hotels,
  round_even(1000 * avg(CASE WHEN base_inventory_rooms > 0 THEN rooms_sold / base_inventory_rooms
                             WHEN rooms_sold IS NOT NULL THEN 0 END), 0) / 1000 AS avg_occupancy,
  count(*) FILTER (WHERE sold_out_flag = 1) AS sold_out
FROM d
