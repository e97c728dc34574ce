-- Room nights sold and released per block, by the latest report of each night inside the block.
WITH latest AS (
  SELECT * FROM block_pickups
  QUALIFY row_number() OVER (PARTITION BY block_id, night ORDER BY reported_at DESC, report_id DESC) = 1),
n AS (
  SELECT b.*, greatest(block_end_date - block_start_date + 1, 0) * rooms_blocked_per_night AS offered,
    (SELECT count(*) FROM latest l WHERE l.block_id = b.block_id AND l.night BETWEEN b.block_start_date AND b.block_end_date
       AND l.rooms_sold IS NOT NULL) AS reported,
    (SELECT coalesce(sum(rooms_sold), 0) FROM latest l WHERE l.block_id = b.block_id
       AND l.night BETWEEN b.block_start_date AND b.block_end_date) AS sold,
    (SELECT coalesce(sum(rooms_released), 0) FROM latest l WHERE l.block_id = b.block_id
       AND l.night BETWEEN b.block_start_date AND b.block_end_date AND l.rooms_sold IS NOT NULL) AS released
  FROM demand_block_actions b)
SELECT n.block_id, n.property_id, n.week_start, offered AS room_nights_blocked, reported AS nights_reported,
  sold AS room_nights_sold, released AS room_nights_released,
  100.0 * sold / nullif(rooms_blocked_per_night * reported, 0) AS pickup_pct,
  sold * p.base_adr_inr AS sold_value_inr, expected_revenue_uplift_inr
FROM n LEFT JOIN property_master p USING (property_id)
