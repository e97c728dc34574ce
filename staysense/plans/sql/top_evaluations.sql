-- The fifteen evaluations with the largest savings.
SELECT CAST(row_number() OVER (ORDER BY savings_inr DESC, rebooking_eval_id) AS INTEGER) AS rank,
  rebooking_eval_id, booking_id, new_supplier, savings_inr, savings_inr - estimated_penalty_inr AS net_profit_inr, decision
FROM rebooking_evaluations ORDER BY savings_inr DESC, rebooking_eval_id LIMIT 15
