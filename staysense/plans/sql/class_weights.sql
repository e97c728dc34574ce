-- Positive sell-out class weight from the label balance.
WITH d AS (SELECT DISTINCT ON (property_id, date) property_id, date, sold_out_flag FROM property_daily),
w AS (SELECT max(sold_out_flag) OVER (PARTITION BY property_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS label,
        lead(date, 14) OVER (PARTITION BY property_id ORDER BY date) AS ahead FROM d),
c AS (SELECT count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives
      FROM w WHERE ahead IS NOT NULL)
SELECT negatives, positives, CASE WHEN positives > 0 THEN least(negatives / positives, 10.0) ELSE 1.0 END AS positive_weight FROM c
