-- Sold-out hotels per ledger week, how many were blocked, and the capture share.
WITH w AS (SELECT DISTINCT week_start FROM demand_block_actions WHERE week_start IS NOT NULL),
sold AS (SELECT DISTINCT w.week_start, d.property_id FROM w JOIN property_daily d
         ON d.sold_out_flag = 1 AND d.date BETWEEN w.week_start AND w.week_start + 6),
blk AS (SELECT DISTINCT week_start, property_id FROM demand_block_actions),
c AS (SELECT w.week_start, count(s.property_id) AS sold_out,
        count(b.property_id) AS blocked
      FROM w LEFT JOIN sold s USING (week_start) LEFT JOIN blk b ON b.week_start = s.week_start AND b.property_id = s.property_id
      GROUP BY w.week_start)
SELECT week_start, sold_out, blocked, sold_out - blocked AS missed,
  round_even(1000.0 * blocked / greatest(sold_out, 1), 0) / 10 AS capture_pct,
  greatest(70 - round_even(1000.0 * blocked / greatest(sold_out, 1), 0) / 10, 0) AS gap_pct
FROM c
