-- The block ledger keeping the smallest block_id per (hotel, block start date);
-- rows with a null hotel or start date all stay.
SELECT *
FROM demand_block_actions a
WHERE property_id IS NULL OR block_start_date IS NULL
  OR block_id = (SELECT min(block_id) FROM demand_block_actions b
                 WHERE b.property_id = a.property_id AND b.block_start_date = a.block_start_date)
