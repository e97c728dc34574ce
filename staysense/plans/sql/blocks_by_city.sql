-- Blocks, rooms and uplift per city.
SELECT city, count(*) AS blocks, sum(rooms_blocked_per_night) AS total_rooms,
  CAST(sum(CAST(expected_revenue_uplift_inr AS DECIMAL(38,2))) AS DOUBLE) AS total_uplift_inr
FROM demand_block_actions GROUP BY city
