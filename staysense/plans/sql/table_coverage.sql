-- Date ranges, distinct cities and hotels, sell-out rate and mean equivalence.
SELECT (SELECT min(date) FROM property_daily) AS daily_first, (SELECT max(date) FROM property_daily) AS daily_last,
  (SELECT min(snapshot_date) FROM rate_snapshots) AS rates_first, (SELECT max(snapshot_date) FROM rate_snapshots) AS rates_last,
  (SELECT min(stay_checkin_date) FROM confirmed_bookings) AS checkin_first,
  (SELECT max(stay_checkin_date) FROM confirmed_bookings) AS checkin_last,
  (SELECT count(DISTINCT city) FROM property_master) AS cities,
  (SELECT count(DISTINCT property_id) FROM property_master) AS hotels,
  (SELECT avg(sold_out_flag) FROM property_daily) AS sellout_rate,
  (SELECT avg(equivalence_score) FROM room_mapping) AS avg_equivalence
