-- The block ledger with ISO date text and uplift in Indian digit grouping.
WITH b AS (SELECT *, CAST(round_even(expected_revenue_uplift_inr, 0) AS BIGINT) AS r FROM demand_block_actions),
s AS (SELECT *, CAST(abs(r) AS VARCHAR) AS digits FROM b)
SELECT block_id, strftime(week_start, '%Y-%m-%d') AS week_start_text, strftime(block_start_date, '%Y-%m-%d') AS block_start_text,
  property_id, rooms_blocked_per_night,
  CASE WHEN r IS NULL THEN NULL ELSE
    (CASE WHEN r < 0 THEN '-' ELSE '' END) ||
    CASE WHEN length(digits) <= 3 THEN digits ELSE
      reverse(rtrim(regexp_replace(reverse(left(digits, length(digits) - 3)), '(\d\d)', '\1,', 'g'), ','))
      || ',' || right(digits, 3) END END AS uplift_text
FROM s
