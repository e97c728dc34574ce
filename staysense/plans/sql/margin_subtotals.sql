-- Margin of rebookings in all eight groupings of city, new supplier and week.
SELECT city, new_supplier, eval_week, count(*) AS rebookings, sum(savings_inr) AS savings_inr,
  sum(estimated_penalty_inr) AS penalties_inr, sum(savings_inr) - sum(estimated_penalty_inr) AS margin_inr
FROM rebooking_evaluations WHERE lower(trim(decision)) = 'rebook'
GROUP BY GROUPING SETS ((city, new_supplier, eval_week), (city, new_supplier), (city, eval_week), (new_supplier, eval_week),
  (city), (new_supplier), (eval_week), ())
