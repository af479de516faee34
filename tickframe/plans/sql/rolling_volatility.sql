-- Sample deviation of 5 and 20 log returns; NULL unless all of them exist.
WITH b AS (
  SELECT ticker, date, CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         lag(CASE WHEN isfinite(close) THEN close::DOUBLE END)
           OVER (PARTITION BY ticker ORDER BY date) AS c1
  FROM daily_bars),
r AS (
  SELECT ticker, date,
    CASE WHEN c1 + 1e-8 <> 0 AND (c + 1e-8) / (c1 + 1e-8) > 0
         THEN ln((c + 1e-8) / (c1 + 1e-8)) END AS lr
  FROM b)
SELECT ticker, date,
  CASE WHEN count(lr) OVER w5 = 5 THEN stddev_samp(lr) OVER w5 END AS volatility_5,
  CASE WHEN count(lr) OVER w20 = 20 THEN stddev_samp(lr) OVER w20 END AS volatility_20
FROM r
WINDOW w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
