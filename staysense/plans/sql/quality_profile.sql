-- Rows, nulls, null percent and repeated rows of every column of the twelve tables.
WITH n AS (
  SELECT 'property_master' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM property_master) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'supplier_reliability' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM supplier_reliability) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'events_calendar' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM events_calendar) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'city_demand_signals' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM city_demand_signals) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'weekly_demand_bycity' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM weekly_demand_bycity) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'property_daily' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM property_daily) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'room_mapping' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM room_mapping) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'rate_snapshots' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM rate_snapshots) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'confirmed_bookings' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM confirmed_bookings) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'demand_block_actions' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM demand_block_actions) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'rebooking_evaluations' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM rebooking_evaluations) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name
  UNION ALL
  SELECT 'weekly_kpi_summary' AS table_name, name AS column_name, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM weekly_kpi_summary) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))) GROUP BY name),
t AS (
  SELECT 'property_master' AS table_name, (SELECT count(*) FROM property_master) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM property_master)) AS distinct_rows
  UNION ALL
  SELECT 'supplier_reliability' AS table_name, (SELECT count(*) FROM supplier_reliability) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM supplier_reliability)) AS distinct_rows
  UNION ALL
  SELECT 'events_calendar' AS table_name, (SELECT count(*) FROM events_calendar) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM events_calendar)) AS distinct_rows
  UNION ALL
  SELECT 'city_demand_signals' AS table_name, (SELECT count(*) FROM city_demand_signals) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demand_signals)) AS distinct_rows
  UNION ALL
  SELECT 'weekly_demand_bycity' AS table_name, (SELECT count(*) FROM weekly_demand_bycity) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM weekly_demand_bycity)) AS distinct_rows
  UNION ALL
  SELECT 'property_daily' AS table_name, (SELECT count(*) FROM property_daily) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM property_daily)) AS distinct_rows
  UNION ALL
  SELECT 'room_mapping' AS table_name, (SELECT count(*) FROM room_mapping) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM room_mapping)) AS distinct_rows
  UNION ALL
  SELECT 'rate_snapshots' AS table_name, (SELECT count(*) FROM rate_snapshots) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM rate_snapshots)) AS distinct_rows
  UNION ALL
  SELECT 'confirmed_bookings' AS table_name, (SELECT count(*) FROM confirmed_bookings) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM confirmed_bookings)) AS distinct_rows
  UNION ALL
  SELECT 'demand_block_actions' AS table_name, (SELECT count(*) FROM demand_block_actions) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM demand_block_actions)) AS distinct_rows
  UNION ALL
  SELECT 'rebooking_evaluations' AS table_name, (SELECT count(*) FROM rebooking_evaluations) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM rebooking_evaluations)) AS distinct_rows
  UNION ALL
  SELECT 'weekly_kpi_summary' AS table_name, (SELECT count(*) FROM weekly_kpi_summary) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM weekly_kpi_summary)) AS distinct_rows)
SELECT n.table_name, n.column_name, t.row_count, n.null_count,
  CASE WHEN t.row_count > 0 THEN round_even(10000.0 * n.null_count / t.row_count, 0) / 100 ELSE 0 END AS null_pct,
  t.row_count - t.distinct_rows AS duplicate_rows
FROM n JOIN t USING (table_name)
