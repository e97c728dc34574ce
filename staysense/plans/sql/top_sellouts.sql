-- The thirty hotels with the highest sell-out rate.
SELECT CAST(row_number() OVER (ORDER BY r DESC, property_id) AS INTEGER) AS rank, property_id, r AS sellout_rate
FROM (SELECT property_id, avg(sold_out_flag) AS r FROM property_daily GROUP BY property_id)
ORDER BY r DESC, property_id LIMIT 30
