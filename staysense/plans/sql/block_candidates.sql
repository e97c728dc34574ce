-- Blocking candidates: each hotel's stand-in forecasts, supplier and defaults.
WITH sig_src AS (SELECT DISTINCT * FROM city_demand_signals),
sfill AS (SELECT median(city_demand_multiplier) AS m FROM sig_src),
sig AS (SELECT DISTINCT ON (city, date) city, date, coalesce(city_demand_multiplier, sfill.m) AS v
        FROM city_demand_signals, sfill),
sroll AS (SELECT city, date, avg(v) OVER (PARTITION BY city ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS r7,
            row_number() OVER (PARTITION BY city ORDER BY date DESC) AS rk FROM sig),
demand AS (SELECT city, avg(r7) AS demand FROM sroll WHERE rk <= 14 GROUP BY city),
daily AS (SELECT DISTINCT ON (property_id, date) property_id, date, sold_out_flag FROM property_daily),
droll AS (SELECT property_id,
            sum(sold_out_flag) OVER (PARTITION BY property_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s,
            row_number() OVER (PARTITION BY property_id ORDER BY date DESC) AS rk FROM daily),
sell AS (SELECT property_id, max(least(s / 5.0, 1.0)) AS p FROM droll WHERE rk <= 14 GROUP BY property_id),
rsrc AS (SELECT DISTINCT * FROM rate_snapshots),
rfill AS (SELECT median(net_rate_inr) AS m FROM rsrc),
q AS (SELECT property_id, supplier_id, standard_room_type, meal_plan, snapshot_date AS date, coalesce(net_rate_inr, rfill.m) AS r
      FROM rsrc, rfill
      QUALIFY row_number() OVER (PARTITION BY property_id, supplier_id, standard_room_type, meal_plan, snapshot_date
                                 ORDER BY captured_at DESC) = 1),
qr AS (SELECT *, avg(r) OVER (PARTITION BY property_id, supplier_id, standard_room_type, meal_plan ORDER BY date
                              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS r7 FROM q),
ql AS (SELECT *, row_number() OVER (PARTITION BY property_id, supplier_id
                                    ORDER BY date DESC, standard_room_type, meal_plan) AS rk FROM qr),
price AS (SELECT property_id, avg(r) AS cur, avg(r7) AS pred FROM ql WHERE rk <= 14 GROUP BY property_id),
fc AS (SELECT p.property_id, coalesce(d.demand, 1.0) AS demand, 0.85 AS demand_confidence,
  coalesce(s.p, 0.0) AS sellout_prob, coalesce(pr.cur, p.base_adr_inr) AS current_rate,
  coalesce(pr.pred, pr.cur, p.base_adr_inr) AS predicted_rate
FROM property_master p LEFT JOIN demand d USING (city) LEFT JOIN sell s USING (property_id)
LEFT JOIN price pr USING (property_id)),
best AS (
  SELECT m.property_id, m.supplier_id AS best_supplier_id, s.booking_failure_rate AS f, s.preferred_supplier_flag AS pf
  FROM room_mapping m LEFT JOIN supplier_reliability s USING (supplier_id)
  QUALIFY row_number() OVER (PARTITION BY m.property_id ORDER BY (m.equivalence_score IS NULL),
    0.4 * m.equivalence_score + 0.3 * (1 - coalesce(s.booking_failure_rate, 0.2)) + 0.3 * coalesce(s.preferred_supplier_flag, 0) DESC,
    m.supplier_id, m.standard_room_type) = 1),
cand AS (
  SELECT p.property_id, p.city, fc.demand AS d, fc.demand_confidence AS dc, fc.sellout_prob AS p,
    fc.current_rate AS cur, fc.predicted_rate AS pred, p.base_adr_inr AS adr, p.popularity_index AS pop,
    coalesce(p.base_inventory_rooms, 20) AS inv, b.best_supplier_id,
    coalesce(b.f, 0.1) AS f, coalesce(b.pf, 0) AS pf
  FROM property_master p JOIN fc USING (property_id) LEFT JOIN best b USING (property_id))
SELECT property_id, city, d AS demand, dc AS demand_confidence, p AS sellout_prob, cur AS current_rate,
  pred AS predicted_rate, adr AS base_adr_inr, pop AS popularity_index, CAST(inv AS INTEGER) AS inventory,
  best_supplier_id, f AS failure_rate, CAST(pf AS INTEGER) AS preferred
FROM cand
