-- %K over 14 rows (NULL on a flat range or a missing input) and %D, the mean of 3 %K values.
WITH b AS (
  SELECT ticker, date,
         CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         CASE WHEN isfinite(high) THEN high::DOUBLE END AS h,
         CASE WHEN isfinite(low) THEN low::DOUBLE END AS l
  FROM daily_bars),
k AS (
  SELECT ticker, date,
    CASE WHEN count(h) OVER w = 14 AND count(l) OVER w = 14 AND c IS NOT NULL
              AND max(h) OVER w <> min(l) OVER w
         THEN 100 * (c - min(l) OVER w) / (max(h) OVER w - min(l) OVER w) END AS stoch_k
  FROM b WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT ticker, date, stoch_k,
  CASE WHEN count(stoch_k) OVER w3 = 3 THEN avg(stoch_k) OVER w3 END AS stoch_d
FROM k WINDOW w3 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
