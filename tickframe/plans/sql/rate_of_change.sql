-- 100 (close - close 10 rows back) / close 10 rows back; NULL when that close is 0 or missing.
WITH b AS (
  SELECT ticker, date, CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         lag(CASE WHEN isfinite(close) THEN close::DOUBLE END, 10)
           OVER (PARTITION BY ticker ORDER BY date) AS c10
  FROM daily_bars)
SELECT ticker, date, CASE WHEN c10 <> 0 THEN 100 * (c - c10) / c10 END AS roc FROM b
