-- The hotel master with city and inventory from each hotel's latest daily report.
WITH d AS (
  SELECT DISTINCT ON (property_id) property_id, city, base_inventory_rooms FROM property_daily ORDER BY property_id, date DESC)
SELECT coalesce(p.property_id, d.property_id) AS property_id, p.property_name,
  CASE WHEN d.property_id IS NULL THEN p.city ELSE d.city END AS city, p.city_tier, p.star_rating,
  CASE WHEN d.property_id IS NULL THEN p.base_inventory_rooms ELSE d.base_inventory_rooms END AS base_inventory_rooms,
  p.base_adr_inr, p.popularity_index
FROM property_master p FULL JOIN d ON p.property_id = d.property_id
