-- All-time rebook percentage and its status.
WITH c AS (SELECT count(*) AS evaluations, count(*) FILTER (WHERE lower(trim(decision)) = 'rebook') AS rebooked
           FROM rebooking_evaluations)
SELECT evaluations, rebooked,
  CASE WHEN evaluations > 0 THEN 100.0 * rebooked / evaluations ELSE 0 END AS rebook_pct,
  CASE WHEN evaluations > 0 AND 100.0 * rebooked / evaluations > 60 THEN 'high'
       WHEN (CASE WHEN evaluations > 0 THEN 100.0 * rebooked / evaluations ELSE 0 END) < 15 THEN 'low' ELSE 'healthy' END AS status
FROM c
