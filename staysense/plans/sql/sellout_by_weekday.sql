-- Mean sell-out flag per weekday.
SELECT CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, count(*) AS days, avg(sold_out_flag) AS sellout_rate
FROM property_daily GROUP BY 1
