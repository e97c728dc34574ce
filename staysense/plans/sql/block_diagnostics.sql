-- Share of hotels blocked, room statistics and reason families for blocks starting 2026-02-16.
WITH b AS (SELECT * FROM demand_block_actions WHERE block_start_date = DATE '2026-02-16')
SELECT count(*) AS blocks, 100.0 * count(*) / (SELECT count(*) FROM property_master) AS block_rate_pct,
  min(rooms_blocked_per_night) AS min_rooms, avg(rooms_blocked_per_night) AS avg_rooms, max(rooms_blocked_per_night) AS max_rooms,
  count(*) FILTER (WHERE contains(block_reason, 'High sellout risk')) AS sellout_reasons,
  count(*) FILTER (WHERE contains(block_reason, 'Demand spike')) AS spike_reasons,
  count(*) FILTER (WHERE contains(block_reason, 'Price inflation')) AS price_reasons,
  count(*) FILTER (WHERE contains(block_reason, 'Event activity')) AS event_reasons,
  count(*) FILTER (WHERE contains(block_reason, 'Composite score')) AS composite_reasons
FROM b
