-- Row and column counts of the twelve tables.
SELECT 'property_master' AS table_name, count(*) AS row_count, 8 AS column_count FROM property_master
UNION ALL SELECT 'supplier_reliability', count(*), 7 FROM supplier_reliability
UNION ALL SELECT 'events_calendar', count(*), 6 FROM events_calendar
UNION ALL SELECT 'city_demand_signals', count(*), 6 FROM city_demand_signals
UNION ALL SELECT 'weekly_demand_bycity', count(*), 3 FROM weekly_demand_bycity
UNION ALL SELECT 'property_daily', count(*), 7 FROM property_daily
UNION ALL SELECT 'room_mapping', count(*), 5 FROM room_mapping
UNION ALL SELECT 'rate_snapshots', count(*), 12 FROM rate_snapshots
UNION ALL SELECT 'confirmed_bookings', count(*), 15 FROM confirmed_bookings
UNION ALL SELECT 'demand_block_actions', count(*), 10 FROM demand_block_actions
UNION ALL SELECT 'rebooking_evaluations', count(*), 18 FROM rebooking_evaluations
UNION ALL SELECT 'weekly_kpi_summary', count(*), 7 FROM weekly_kpi_summary
