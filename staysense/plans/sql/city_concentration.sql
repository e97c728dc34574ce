-- Share of blocks per city with dominance and least-blocked flags.
WITH c AS (SELECT city, count(*) AS blocks FROM demand_block_actions GROUP BY city),
t AS (SELECT sum(blocks) AS total, count(*) AS cities FROM c)
SELECT city, blocks, 100.0 * blocks / total AS share_pct, 100.0 * blocks / total > 50 AS dominant,
  cities >= 3 AND row_number() OVER (ORDER BY blocks, city) <= 3 AS least_three
FROM c, t
