-- Rule-based recommendations for the week of 2026-02-16, in rule order; the
-- wording of each recommendation is free, so only category and priority are stated.
WITH e AS (
  SELECT savings_inr, new_supplier, lower(trim(decision)) AS d FROM rebooking_evaluations
  WHERE eval_week = DATE '2026-02-16'),
sold AS (
  SELECT DISTINCT property_id FROM property_daily
  WHERE sold_out_flag = 1 AND date BETWEEN DATE '2026-02-16' AND DATE '2026-02-22'),
blk AS (SELECT DISTINCT property_id FROM demand_block_actions WHERE week_start = DATE '2026-02-16'),
skips AS (SELECT savings_inr FROM e WHERE d = 'skip'),
cut AS (SELECT quantile_cont(savings_inr, 0.75) AS c FROM skips),
f AS (
  SELECT
    (SELECT count(DISTINCT property_id) FROM demand_block_actions WHERE week_start = DATE '2026-02-16') AS props,
    (SELECT CASE WHEN count(*) = 0 THEN 0.0
            ELSE round_even(1000.0 * count(*) FILTER (WHERE d = 'rebook') / count(*), 0) / 10 END FROM e) AS pct,
    (SELECT greatest(70 - round_even(1000.0 * count(b.property_id) / greatest(count(*), 1), 0) / 10, 0)
     FROM sold s LEFT JOIN blk b USING (property_id)) AS gap,
    (SELECT coalesce(sum(savings_inr) FILTER (WHERE savings_inr > cut.c), 0) FROM skips, cut) AS missed,
    (SELECT count(*) FROM e WHERE d = 'rebook') AS rebooks),
rules AS (
  SELECT * FROM (VALUES (1, 'Blocking Strategy', 'High'), (2, 'Blocking Strategy', 'High'),
    (3, 'Rebooking Optimization', 'Medium'), (4, 'Rebooking Optimization', 'High'),
    (5, 'Supplier Optimization', 'Medium'), (6, 'General', 'Low')) r(k, category, priority))
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS seq, category, priority
FROM rules, f
WHERE CASE k WHEN 1 THEN gap > 10 WHEN 2 THEN props = 0 WHEN 3 THEN pct < 20
             WHEN 4 THEN missed > 10000 WHEN 5 THEN rebooks > 0 ELSE true END
