-- Box-plot figures of quoted rates per room type.
WITH r AS (SELECT standard_room_type, net_rate_inr AS x FROM rate_snapshots WHERE net_rate_inr IS NOT NULL),
q AS (SELECT standard_room_type, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM r GROUP BY 1)
SELECT q.standard_room_type, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN r USING (standard_room_type) GROUP BY ALL
