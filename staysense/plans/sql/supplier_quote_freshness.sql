-- Feed health per supplier and hotel: quotes, scrape dates, days since the last scrape
-- (from the table's latest snapshot date) and the share of quotes captured after their snapshot date.
WITH q AS (SELECT DISTINCT * FROM rate_snapshots),
g AS (
  SELECT supplier_id, property_id, count(*) AS quotes, count(DISTINCT snapshot_date) AS scrape_dates,
    min(snapshot_date) AS first_snapshot_date, max(snapshot_date) AS last_snapshot_date,
    max(captured_at) AS last_captured_at,
    sum(CASE WHEN CAST(captured_at AS DATE) - snapshot_date >= 1 THEN 1 ELSE 0 END) AS late_quotes,
    count(CAST(captured_at AS DATE) - snapshot_date) AS timed,
    max(CAST(captured_at AS DATE) - snapshot_date) AS max_capture_lag_days
  FROM q GROUP BY supplier_id, property_id)
SELECT supplier_id, property_id, quotes, scrape_dates, first_snapshot_date, last_snapshot_date, last_captured_at,
  (SELECT max(snapshot_date) FROM rate_snapshots) - last_snapshot_date AS days_since_last_scrape,
  late_quotes, late_quotes / nullif(timed, 0) AS late_share, max_capture_lag_days
FROM g
