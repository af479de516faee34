-- Mean of the current and n-1 previous closes; NULL unless all n closes are finite.
WITH b AS (
  SELECT ticker, date, CASE WHEN isfinite(close) THEN close::DOUBLE END AS c
  FROM daily_bars)
SELECT ticker, date,
  CASE WHEN count(c) OVER w20 = 20 THEN avg(c) OVER w20 END AS sma_20,
  CASE WHEN count(c) OVER w50 = 50 THEN avg(c) OVER w50 END AS sma_50
FROM b
WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
