-- Bursts of scrapes per supplier: a row that comes 6 hours or more after the one before starts a new one.
WITH q AS (SELECT DISTINCT * FROM rate_snapshots),
gaps AS (
  SELECT supplier_id, property_id, captured_at,
    captured_at - lag(captured_at) OVER (PARTITION BY supplier_id ORDER BY captured_at) >= INTERVAL 6 HOURS AS starts
  FROM q),
numbered AS (
  SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY supplier_id ORDER BY captured_at) AS burst FROM gaps),
bursts AS (
  SELECT supplier_id, burst, min(captured_at) AS burst_start, max(captured_at) AS burst_end,
    count(*) AS quotes, count(DISTINCT property_id) AS hotels
  FROM numbered GROUP BY supplier_id, burst)
SELECT supplier_id, burst_start, burst_end, quotes, hotels,
  (epoch_us(burst_start) - epoch_us(lag(burst_end) OVER (PARTITION BY supplier_id ORDER BY burst))) / 3600000000.0 AS silence_hours
FROM bursts
