-- Confusion counts and ratios of stand-in sell-out forecasts.
WITH d AS (SELECT DISTINCT ON (property_id, date) property_id, date, sold_out_flag FROM property_daily),
w AS (SELECT max(sold_out_flag) OVER x1 AS label, lead(date, 14) OVER x AS ahead,
        least(sum(sold_out_flag) OVER x30 / 5.0, 1.0) AS q
      FROM d WINDOW x AS (PARTITION BY property_id ORDER BY date),
        x1 AS (x ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING), x30 AS (x ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
s AS (SELECT label, q FROM w WHERE ahead IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND q >= 0.5) AS tp, count(*) FILTER (WHERE label = 0 AND q >= 0.5) AS fp,
        count(*) FILTER (WHERE label = 0 AND q < 0.5) AS tn, count(*) FILTER (WHERE label = 1 AND q < 0.5) AS fn FROM s),
auc AS (
  SELECT sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS roc_auc FROM (
    SELECT q, pos, neg, coalesce(sum(neg) OVER (ORDER BY q ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM (SELECT q, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY q)))
SELECT tp, fp, tn, fn, round_even(10000 * (tp + tn) / (tp + fp + tn + fn), 0) / 10000 AS accuracy,
  round_even(10000 * CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END, 0) / 10000 AS precision,
  round_even(10000 * CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, 0) / 10000 AS recall,
  round_even(10000 * CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp > 0
    THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) ELSE 0 END, 0) / 10000 AS f1,
  round_even(10000 * roc_auc, 0) / 10000 AS roc_auc
FROM c, auc
