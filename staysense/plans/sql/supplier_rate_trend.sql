-- Mean quoted rate per snapshot date and supplier.
SELECT snapshot_date, supplier_id, count(*) AS quotes, avg(net_rate_inr) AS avg_rate
FROM rate_snapshots GROUP BY ALL
