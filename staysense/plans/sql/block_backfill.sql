-- Hotels to block in each of the 26 weeks from 2025-09-29, events moved to each week's year.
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
  FROM property_master p JOIN fc USING (property_id) LEFT JOIN best b USING (property_id)),
parts AS (
  SELECT *,
    CASE WHEN d <= 1.0 THEN 0.0 ELSE least((d - 1.0) / (1.3 - 1.0), 1.0) END AS ds,
    sqrt(least(p / 0.4, 1.0)) AS ss,
    CASE WHEN adr * pop IS NULL THEN NULL ELSE least(adr * pop / 10000.0, 1.0) END AS rs,
    least((1.0 - f) + CASE WHEN pf = 1 THEN 0.2 ELSE 0.0 END, 1.0) AS sups,
    CASE WHEN cur <= 0 THEN 0.0 WHEN (pred - cur) / cur <= 0 THEN 0.0
         ELSE least(((pred - cur) / cur) / 0.16, 1.0) END AS ps
  FROM cand),
scored AS (
  SELECT *, round_even(10000 * ds, 0) / 10000 AS demand_score, round_even(10000 * ss, 0) / 10000 AS sellout_score,
    round_even(10000 * rs, 0) / 10000 AS revenue_score, round_even(10000 * sups, 0) / 10000 AS supplier_score,
    round_even(10000 * ps, 0) / 10000 AS price_score,
    round_even(10000 * (0.35 * ds + 0.30 * ss + 0.20 * rs + 0.10 * sups + 0.05 * ps), 0) / 10000 AS total_score
  FROM parts),
wk AS (SELECT CAST(DATE '2025-09-29' + CAST(7 * i AS INTEGER) AS DATE) AS w FROM range(26) t(i)),
ev AS (
  SELECT DISTINCT wk.w, city, demand_intensity,
    CAST(make_date(year(wk.w), month(start_date), least(day(start_date), CASE WHEN month(start_date) = 2 THEN 28 ELSE 31 END)) AS DATE) AS s,
    CAST(make_date(year(wk.w), month(end_date), least(day(end_date), CASE WHEN month(end_date) = 2 THEN 28 ELSE 31 END)) AS DATE) AS e
  FROM events_calendar, wk),
overlap AS (
  SELECT w, city, max(demand_intensity) AS e FROM ev
  WHERE e >= s AND s <= w + 6 AND e >= w GROUP BY w, city),
kept AS (
  SELECT sc.*, wk.w, coalesce(o.e, 0) AS e FROM scored sc CROSS JOIN wk
  LEFT JOIN overlap o ON o.city = sc.city AND o.w = wk.w
  WHERE total_score >= 0.70 AND (p >= 0.4 OR d >= 1.3)),
sized AS (
  SELECT *, least(p * 0.4 + (d - 1.0) * 0.2 + CASE WHEN e > 0 THEN e * 0.10 ELSE 0 END, 0.4) AS frac,
    greatest(0.1, d - 1.0) * 0.5 * CASE WHEN e > 0 THEN 1.0 + e * 0.15 ELSE 1.0 END AS premium
  FROM kept),
roomed AS (
  SELECT *, CAST(least(greatest(CAST(ceil(inv * frac) AS BIGINT), 2), CAST(floor(inv * 0.4) AS BIGINT)) AS INTEGER) AS rooms
  FROM sized)
SELECT w AS week_start, property_id, rooms AS rooms_to_block,
  round_even(100 * (rooms * 7 * adr * premium * p), 0) / 100 AS expected_revenue_uplift, total_score
FROM roomed
