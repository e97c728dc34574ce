-- Supplier rates in long form.
SELECT supplier_id, 'booking_failure_rate' AS metric, booking_failure_rate AS value FROM supplier_reliability
UNION ALL SELECT supplier_id, 'supplier_cancellation_rate', supplier_cancellation_rate FROM supplier_reliability
UNION ALL SELECT supplier_id, 'dispute_rate', dispute_rate FROM supplier_reliability
