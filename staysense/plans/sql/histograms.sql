-- Equal-width histograms: the maximum lands in the last bin, a constant variable in bin 1.
WITH v AS (
  SELECT 'base_adr_inr' AS variable, CAST(base_adr_inr AS DOUBLE) AS x, 30 AS n FROM property_master
  UNION ALL SELECT 'popularity_index', CAST(popularity_index AS DOUBLE), 30 FROM property_master
  UNION ALL SELECT 'occupancy', CASE WHEN base_inventory_rooms > 0 THEN rooms_sold / base_inventory_rooms END, 50
    FROM property_daily
  UNION ALL SELECT 'booking_requests', CAST(booking_requests AS DOUBLE), 50 FROM property_daily
  UNION ALL SELECT 'markup_pct', CAST(markup_pct AS DOUBLE), 40 FROM confirmed_bookings
  UNION ALL SELECT 'lead_days', CAST(least(date_diff('day', booked_date, stay_checkin_date), 90) AS DOUBLE), 40
    FROM confirmed_bookings
),
nn AS (SELECT * FROM v WHERE x IS NOT NULL),
r AS (SELECT variable, min(x) AS lo, max(x) AS hi, any_value(n) AS n FROM nn GROUP BY variable),
b AS (
  SELECT nn.variable, r.lo, r.hi, r.n,
    CAST(CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((nn.x - r.lo) / ((r.hi - r.lo) / r.n)) + 1, r.n) END AS INTEGER) AS bin
  FROM nn JOIN r USING (variable)
)
SELECT variable, bin, lo + (bin - 1) * ((hi - lo) / n) AS lower, lo + bin * ((hi - lo) / n) AS upper, count(*) AS rows
FROM b GROUP BY variable, bin, lo, hi, n
