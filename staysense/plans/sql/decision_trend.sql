-- Evaluations per decision, per week and overall.
WITH e AS (SELECT CASE lower(trim(decision)) WHEN 'rebook' THEN 'Rebook' WHEN 'skip' THEN 'Skip' END AS decision, eval_week
           FROM rebooking_evaluations)
SELECT CASE grouping(decision, eval_week) WHEN 0 THEN 'week' WHEN 1 THEN 'decision' ELSE 'all' END AS level,
  decision, eval_week, count(*) AS evaluations
FROM e GROUP BY ROLLUP (decision, eval_week)
