-- Blocks with and without a reason, per week and in total.
WITH b AS (SELECT week_start, block_reason IS NOT NULL AND trim(block_reason) <> '' AS has FROM demand_block_actions)
SELECT week_start, count(*) AS blocks, count(*) FILTER (WHERE has) AS with_reason,
  count(*) FILTER (WHERE NOT has) AS without_reason
FROM b GROUP BY ROLLUP (week_start)
