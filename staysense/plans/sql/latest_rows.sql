-- Each hotel's 14 latest daily rows.
SELECT property_id, date, CAST(rk AS INTEGER) AS recency_rank FROM (
  SELECT property_id, date, row_number() OVER (PARTITION BY property_id ORDER BY date DESC) AS rk
  FROM (SELECT DISTINCT property_id, date FROM property_daily)) WHERE rk <= 14
