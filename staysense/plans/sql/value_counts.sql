-- Frequencies of tier, star rating, status, room type and cancellation type.
SELECT attribute, value, count(*) AS rows FROM (
  SELECT 'city_tier' AS attribute, city_tier AS value FROM property_master
  UNION ALL SELECT 'star_rating', CAST(star_rating AS VARCHAR) FROM property_master
  UNION ALL SELECT 'booking_status', booking_status FROM confirmed_bookings
  UNION ALL SELECT 'standard_room_type', standard_room_type FROM confirmed_bookings
  UNION ALL SELECT 'cancellation_type', cancellation_type FROM confirmed_bookings)
WHERE value IS NOT NULL GROUP BY attribute, value
