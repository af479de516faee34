-- Volume change against the previous row and the 20-row z-score (sample deviation + 1e-8).
WITH b AS (
  SELECT ticker, date, CASE WHEN isfinite(volume) THEN volume::DOUBLE END AS v FROM daily_bars)
SELECT ticker, date,
  v - lag(v) OVER (PARTITION BY ticker ORDER BY date) AS volume_delta,
  CASE WHEN count(v) OVER w = 20 THEN (v - avg(v) OVER w) / (stddev_samp(v) OVER w + 1e-8) END AS volume_z
FROM b WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
