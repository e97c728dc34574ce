-- Week-over-week alerts over the merged KPI ledger: fresh rows for every ledger week,
-- stored rows for the rest; weeks holding several rows are left out.
WITH src AS (
  SELECT week_start FROM demand_block_actions WHERE week_start IS NOT NULL
  UNION SELECT eval_week FROM rebooking_evaluations WHERE eval_week IS NOT NULL),
b AS (
  SELECT week_start, count(DISTINCT property_id) AS props FROM demand_block_actions GROUP BY week_start),
e AS (
  SELECT eval_week AS week_start,
    sum(CASE WHEN lower(trim(decision)) = 'rebook'
        THEN CAST(savings_inr - estimated_penalty_inr AS DECIMAL(38,2)) END) AS margin
  FROM rebooking_evaluations GROUP BY eval_week),
fresh AS (
  SELECT src.week_start, coalesce(b.props, 0) AS properties_blocked,
    round_even(coalesce(CAST(e.margin AS DOUBLE), 0.0), 2) AS margin_recovered_inr
  FROM src LEFT JOIN b USING (week_start) LEFT JOIN e USING (week_start)),
kpi AS (
  SELECT week_start, properties_blocked, margin_recovered_inr FROM weekly_kpi_summary k
  WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.week_start = k.week_start)
  UNION ALL SELECT * FROM fresh),
single AS (
  SELECT week_start, any_value(properties_blocked) AS pb, any_value(margin_recovered_inr) AS m
  FROM kpi WHERE week_start IS NOT NULL GROUP BY week_start HAVING count(*) = 1),
seq AS (
  SELECT week_start, pb, m, lag(week_start) OVER w AS previous_week, lag(pb) OVER w AS ppb, lag(m) OVER w AS pm
  FROM single WINDOW w AS (ORDER BY week_start))
SELECT week_start, previous_week, pb IS DISTINCT FROM ppb AS blocked_changed,
  CASE WHEN pm > 0 THEN 100.0 * (m - pm) / pm END AS margin_change_pct,
  coalesce(CASE WHEN pm > 0 THEN 100.0 * (m - pm) / pm END > 10
           OR CASE WHEN pm > 0 THEN 100.0 * (m - pm) / pm END < -10, false) AS margin_alert
FROM seq WHERE previous_week IS NOT NULL
