-- Each hotel with ledger counts and gross rebooking savings.
WITH b AS (SELECT property_id, count(*) AS n FROM demand_block_actions GROUP BY 1),
e AS (SELECT property_id, count(*) AS n,
        count(*) FILTER (WHERE lower(trim(decision)) = 'rebook') AS r,
        sum(CAST(savings_inr AS DECIMAL(38,2))) FILTER (WHERE lower(trim(decision)) = 'rebook') AS s
      FROM rebooking_evaluations GROUP BY 1)
SELECT p.property_id, p.property_name, p.city, p.star_rating,
  coalesce(b.n, 0) AS blocks, coalesce(e.n, 0) AS evaluations, coalesce(e.r, 0) AS rebookings,
  coalesce(CAST(e.s AS DOUBLE), 0) AS gross_savings_inr
FROM property_master p LEFT JOIN b USING (property_id) LEFT JOIN e USING (property_id)
