-- Savings kept after rebookings were carried out, against their estimates, per week and new supplier.
WITH final AS (
  SELECT * FROM rebooking_executions
  QUALIFY row_number() OVER (PARTITION BY rebooking_eval_id ORDER BY executed_at DESC, execution_id DESC) = 1),
e AS (
  SELECT v.*, coalesce(f.moved_flag = 1, false) AS moved, f.final_cost_inr AS cost, f.penalty_paid_inr AS penalty
  FROM rebooking_evaluations v LEFT JOIN final f USING (rebooking_eval_id)
  WHERE lower(trim(v.decision)) = 'rebook'),
s AS (
  SELECT eval_week, new_supplier, count(*) AS rebook_decisions, count(*) FILTER (moved) AS moved,
    count(*) FILTER (moved AND cost + penalty IS NOT NULL) AS settled,
    coalesce(sum(savings_inr - estimated_penalty_inr) FILTER (moved AND cost + penalty IS NOT NULL), 0) AS estimated_net_inr,
    coalesce(sum(old_cost_inr - cost - penalty) FILTER (moved), 0) AS realized_net_inr
  FROM e GROUP BY eval_week, new_supplier)
SELECT *, CASE WHEN estimated_net_inr > 0 THEN 100 * realized_net_inr / estimated_net_inr END AS kept_pct FROM s
