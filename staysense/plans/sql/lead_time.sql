-- Days from booking to check-in.
SELECT DISTINCT booking_id, CAST(date_diff('day', booked_date, stay_checkin_date) AS INTEGER) AS lead_time_days
FROM confirmed_bookings
