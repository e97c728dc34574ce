-- Pearson correlation of each ordered pair of numeric daily columns.
WITH l AS (SELECT * FROM property_daily),
pairs AS (
  SELECT x.n AS x, y.n AS y FROM
  (VALUES ('base_inventory_rooms'), ('booking_requests'), ('rooms_sold'), ('sold_out_flag')) x(n),
  (VALUES ('base_inventory_rooms'), ('booking_requests'), ('rooms_sold'), ('sold_out_flag')) y(n)),
v AS (
  SELECT p.x, p.y,
    CASE p.x WHEN 'base_inventory_rooms' THEN base_inventory_rooms WHEN 'booking_requests' THEN booking_requests
             WHEN 'rooms_sold' THEN rooms_sold ELSE sold_out_flag END :: DOUBLE AS a,
    CASE p.y WHEN 'base_inventory_rooms' THEN base_inventory_rooms WHEN 'booking_requests' THEN booking_requests
             WHEN 'rooms_sold' THEN rooms_sold ELSE sold_out_flag END :: DOUBLE AS b
  FROM l, pairs p)
SELECT x, y, CASE WHEN count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) < 2
  OR var_pop(a) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) = 0
  OR var_pop(b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) = 0 THEN NULL
  ELSE corr(a, b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) END AS corr
FROM v GROUP BY x, y
