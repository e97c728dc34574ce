-- Rows per table that point to unknown hotels, suppliers or bookings, or whose dates run backwards.
SELECT 'property_daily' AS table_name, 'unknown_hotel' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM property_master k WHERE k.property_id = t.property_id)) AS failed FROM property_daily t
UNION ALL
SELECT 'room_mapping' AS table_name, 'unknown_hotel' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM property_master k WHERE k.property_id = t.property_id)) AS failed FROM room_mapping t
UNION ALL
SELECT 'rate_snapshots' AS table_name, 'unknown_hotel' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM property_master k WHERE k.property_id = t.property_id)) AS failed FROM rate_snapshots t
UNION ALL
SELECT 'confirmed_bookings' AS table_name, 'unknown_hotel' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM property_master k WHERE k.property_id = t.property_id)) AS failed FROM confirmed_bookings t
UNION ALL
SELECT 'demand_block_actions' AS table_name, 'unknown_hotel' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM property_master k WHERE k.property_id = t.property_id)) AS failed FROM demand_block_actions t
UNION ALL
SELECT 'rebooking_evaluations' AS table_name, 'unknown_hotel' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM property_master k WHERE k.property_id = t.property_id)) AS failed FROM rebooking_evaluations t
UNION ALL
SELECT 'room_mapping' AS table_name, 'unknown_supplier' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM supplier_reliability k WHERE k.supplier_id = t.supplier_id)) AS failed FROM room_mapping t
UNION ALL
SELECT 'rate_snapshots' AS table_name, 'unknown_supplier' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM supplier_reliability k WHERE k.supplier_id = t.supplier_id)) AS failed FROM rate_snapshots t
UNION ALL
SELECT 'demand_block_actions' AS table_name, 'unknown_supplier' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM supplier_reliability k WHERE k.supplier_id = t.supplier_id)) AS failed FROM demand_block_actions t
UNION ALL
SELECT 'confirmed_bookings' AS table_name, 'unknown_supplier' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM supplier_reliability k WHERE k.supplier_id = t.supplier_id_booked)) AS failed FROM confirmed_bookings t
UNION ALL
SELECT 'rebooking_evaluations' AS table_name, 'unknown_supplier' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM supplier_reliability k WHERE k.supplier_id = t.new_supplier)) AS failed FROM rebooking_evaluations t
UNION ALL
SELECT 'rebooking_evaluations' AS table_name, 'unknown_booking' AS rule, count(*) AS row_count,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM confirmed_bookings k WHERE k.booking_id = t.booking_id)) AS failed FROM rebooking_evaluations t
UNION ALL
SELECT 'events_calendar', 'reversed_dates', count(*), count(*) FILTER (end_date < start_date) FROM events_calendar
UNION ALL
SELECT 'demand_block_actions', 'reversed_dates', count(*), count(*) FILTER (block_end_date < block_start_date) FROM demand_block_actions
UNION ALL
SELECT 'confirmed_bookings', 'reversed_dates', count(*), count(*) FILTER (stay_checkout_date <= stay_checkin_date) FROM confirmed_bookings
