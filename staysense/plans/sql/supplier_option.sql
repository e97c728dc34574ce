-- Best supplier per recorded block: available quotes inside the block, or within
-- 30 days each side when the block has none; highest mean quote score wins.
WITH b AS (SELECT DISTINCT property_id, block_start_date, block_end_date FROM demand_block_actions),
q AS (SELECT DISTINCT * FROM rate_snapshots WHERE availability_flag = 1),
j AS (
  SELECT b.*, q.supplier_id, q.standard_room_type, q.meal_plan, q.snapshot_date, q.net_rate_inr,
    q.cancellation_type, q.cancel_penalty_pct,
    q.snapshot_date BETWEEN b.block_start_date AND b.block_end_date AS inner_q
  FROM b JOIN q ON q.property_id = b.property_id
    AND q.snapshot_date BETWEEN b.block_start_date - 30 AND b.block_end_date + 30),
c AS (
  SELECT *, max(CAST(inner_q AS INTEGER)) OVER (PARTITION BY property_id, block_start_date, block_end_date) AS any_inner
  FROM j),
k AS (
  SELECT *, max(net_rate_inr) OVER (PARTITION BY property_id, block_start_date, block_end_date) AS top
  FROM c WHERE inner_q OR any_inner = 0),
best AS (
  SELECT m.property_id, m.supplier_id AS best_supplier_id
  FROM room_mapping m LEFT JOIN supplier_reliability s USING (supplier_id)
  QUALIFY row_number() OVER (PARTITION BY m.property_id ORDER BY (m.equivalence_score IS NULL),
    0.4 * m.equivalence_score + 0.3 * (1 - coalesce(s.booking_failure_rate, 0.2)) + 0.3 * coalesce(s.preferred_supplier_flag, 0) DESC,
    m.supplier_id, m.standard_room_type) = 1),
s AS (
  SELECT k.*,
    0.3 * (1 - coalesce(r.booking_failure_rate, 0.2)) + 0.25 * coalesce(r.preferred_supplier_flag, 0)
      + 0.25 * CASE WHEN k.cancellation_type = 'Refundable' THEN 1.0 ELSE 0.0 END
      + 0.2 * (1 - CASE WHEN k.top = 0 THEN NULL ELSE k.net_rate_inr / k.top END)
      + CASE WHEN k.supplier_id = bs.best_supplier_id THEN 0.15 ELSE 0.0 END AS sc
  FROM k LEFT JOIN supplier_reliability r USING (supplier_id) LEFT JOIN best bs USING (property_id)),
per AS (
  SELECT property_id, block_start_date, block_end_date, supplier_id, avg(CAST(sc AS DECIMAL(38,12))) AS score,
    CAST(sum(CAST(net_rate_inr AS DECIMAL(38,8))) * 100000000 AS HUGEINT) AS rate_units, count(net_rate_inr) AS rate_n,
    CAST(sum(CAST(cancel_penalty_pct AS DECIMAL(38,8))) * 100000000 AS HUGEINT) AS pct_units,
    count(cancel_penalty_pct) AS pct_n, count(DISTINCT snapshot_date) AS dates,
    arg_min(cancellation_type, (snapshot_date, standard_room_type, meal_plan))
      FILTER (WHERE cancellation_type IS NOT NULL) AS ctype
  FROM s GROUP BY ALL),
-- Exact half-even means: units are 1e-8, so the mean at d places is units / (n * 10^(8-d)).
m AS (
  SELECT *, rate_n * 1000000 AS rd, pct_n * 100000 AS pd FROM per),
r AS (
  SELECT *,
    CASE WHEN rate_n = 0 THEN NULL ELSE (rate_units // rd + CASE WHEN 2 * (rate_units % rd) > rd
      OR (2 * (rate_units % rd) = rd AND (rate_units // rd) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 END AS rate,
    CASE WHEN pct_n = 0 THEN NULL ELSE (pct_units // pd + CASE WHEN 2 * (pct_units % pd) > pd
      OR (2 * (pct_units % pd) = pd AND (pct_units // pd) % 2 = 1) THEN 1 ELSE 0 END) / 1000.0 END AS pct
  FROM m)
SELECT property_id, block_start_date, block_end_date, supplier_id,
  round_even(10000 * score, 0) / 10000 AS score, rate AS avg_rate, pct AS avg_penalty_pct, ctype AS cancellation_type,
  round_even(10 * (100.0 * dates / (date_diff('day', block_start_date, block_end_date) + 1)), 0) / 10 AS coverage_pct
FROM r
QUALIFY row_number() OVER (PARTITION BY property_id, block_start_date, block_end_date
                           ORDER BY score IS NULL, score DESC, supplier_id) = 1
