-- The ten most frequent block reason parts.
WITH parts AS (
  SELECT trim(unnest(string_split(block_reason, '+'))) AS reason
  FROM demand_block_actions WHERE block_reason IS NOT NULL AND trim(block_reason) <> ''),
c AS (SELECT reason, count(*) AS blocks FROM parts WHERE reason <> '' GROUP BY reason)
SELECT CAST(row_number() OVER (ORDER BY blocks DESC, reason) AS INTEGER) AS rank, reason, blocks
FROM c ORDER BY blocks DESC, reason LIMIT 10
