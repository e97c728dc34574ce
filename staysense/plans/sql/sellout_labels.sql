-- Whether each hotel sells out on any of its next 14 rows.
WITH d AS (SELECT DISTINCT ON (property_id, date) property_id, date, sold_out_flag FROM property_daily),
w AS (
  SELECT property_id, date,
    max(sold_out_flag) OVER (PARTITION BY property_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS label,
    lead(date, 14) OVER (PARTITION BY property_id ORDER BY date) AS ahead
  FROM d)
SELECT property_id, date, CAST(label AS INTEGER) AS label FROM w WHERE ahead IS NOT NULL
