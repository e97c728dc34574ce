-- Most frequent value of each text column with nulls, per table, exact repeats counted once.
WITH l AS (
  SELECT 'property_master' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT property_id, property_name, city, city_tier FROM (SELECT DISTINCT * FROM property_master)) UNPIVOT INCLUDE NULLS (value FOR name IN (property_id, property_name, city, city_tier)))
  UNION ALL
  SELECT 'supplier_reliability' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT supplier_id, supplier_name FROM (SELECT DISTINCT * FROM supplier_reliability)) UNPIVOT INCLUDE NULLS (value FOR name IN (supplier_id, supplier_name)))
  UNION ALL
  SELECT 'events_calendar' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT city, event_name, event_type FROM (SELECT DISTINCT * FROM events_calendar)) UNPIVOT INCLUDE NULLS (value FOR name IN (city, event_name, event_type)))
  UNION ALL
  SELECT 'city_demand_signals' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT city FROM (SELECT DISTINCT * FROM city_demand_signals)) UNPIVOT INCLUDE NULLS (value FOR name IN (city)))
  UNION ALL
  SELECT 'weekly_demand_bycity' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT city FROM (SELECT DISTINCT * FROM weekly_demand_bycity)) UNPIVOT INCLUDE NULLS (value FOR name IN (city)))
  UNION ALL
  SELECT 'property_daily' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT property_id, city FROM (SELECT DISTINCT * FROM property_daily)) UNPIVOT INCLUDE NULLS (value FOR name IN (property_id, city)))
  UNION ALL
  SELECT 'room_mapping' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT property_id, supplier_id, standard_room_type FROM (SELECT DISTINCT * FROM room_mapping)) UNPIVOT INCLUDE NULLS (value FOR name IN (property_id, supplier_id, standard_room_type)))
  UNION ALL
  SELECT 'rate_snapshots' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT property_id, city, supplier_id, standard_room_type, meal_plan, cancellation_type FROM (SELECT DISTINCT * FROM rate_snapshots)) UNPIVOT INCLUDE NULLS (value FOR name IN (property_id, city, supplier_id, standard_room_type, meal_plan, cancellation_type)))
  UNION ALL
  SELECT 'confirmed_bookings' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT booking_id, property_id, city, supplier_id_booked, standard_room_type, meal_plan, booking_status, cancellation_type FROM (SELECT DISTINCT * FROM confirmed_bookings)) UNPIVOT INCLUDE NULLS (value FOR name IN (booking_id, property_id, city, supplier_id_booked, standard_room_type, meal_plan, booking_status, cancellation_type)))
  UNION ALL
  SELECT 'demand_block_actions' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT block_id, property_id, city, supplier_id, block_reason FROM (SELECT DISTINCT * FROM demand_block_actions)) UNPIVOT INCLUDE NULLS (value FOR name IN (block_id, property_id, city, supplier_id, block_reason)))
  UNION ALL
  SELECT 'rebooking_evaluations' AS table_name, name AS column_name, value AS v
  FROM (SELECT * FROM (SELECT rebooking_eval_id, booking_id, property_id, city, room_type, meal_plan, old_supplier, new_supplier, decision FROM (SELECT DISTINCT * FROM rebooking_evaluations)) UNPIVOT INCLUDE NULLS (value FOR name IN (rebooking_eval_id, booking_id, property_id, city, room_type, meal_plan, old_supplier, new_supplier, decision)))),
c AS (SELECT table_name, column_name, v, count(*) AS n FROM l GROUP BY ALL),
nulls AS (SELECT table_name, column_name, n AS filled FROM c WHERE v IS NULL),
best AS (SELECT table_name, column_name, v AS mode_value FROM c WHERE v IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, v) = 1)
SELECT table_name, column_name, mode_value, filled FROM best JOIN nulls USING (table_name, column_name)
