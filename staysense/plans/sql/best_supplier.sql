-- Best supplier mapping per hotel.
WITH m AS (
  SELECT m.property_id, m.supplier_id, m.standard_room_type, m.equivalence_score,
    s.booking_failure_rate AS f, s.preferred_supplier_flag AS p,
    0.4 * m.equivalence_score + 0.3 * (1 - coalesce(s.booking_failure_rate, 0.2))
      + 0.3 * coalesce(s.preferred_supplier_flag, 0) AS score
  FROM room_mapping m LEFT JOIN supplier_reliability s USING (supplier_id)
)
SELECT property_id, supplier_id AS best_supplier_id, f AS best_failure_rate,
  CAST(p AS INTEGER) AS best_preferred, score
FROM m
QUALIFY row_number() OVER (PARTITION BY property_id
  ORDER BY (equivalence_score IS NULL), score DESC, supplier_id, standard_room_type) = 1
