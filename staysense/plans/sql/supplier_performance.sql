-- Per new supplier over rebooked evaluations.
SELECT new_supplier, count(*) AS rebookings, avg(savings_inr) AS avg_savings_inr,
  CAST(sum(CAST(savings_inr AS DECIMAL(38,2))) AS DOUBLE) AS total_savings_inr,
  avg(risk_score) AS avg_risk, avg(confidence) AS avg_confidence
FROM rebooking_evaluations WHERE lower(trim(decision)) = 'rebook' GROUP BY new_supplier
