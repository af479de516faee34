-- Simple and log one-row returns of close (log with 1e-8 added to both closes).
WITH b AS (
  SELECT ticker, date, CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         lag(CASE WHEN isfinite(close) THEN close::DOUBLE END)
           OVER (PARTITION BY ticker ORDER BY date) AS c1
  FROM daily_bars)
SELECT ticker, date,
  CASE WHEN c1 <> 0 THEN c / c1 - 1 END AS return_1d,
  CASE WHEN c1 + 1e-8 <> 0 AND (c + 1e-8) / (c1 + 1e-8) > 0
       THEN ln((c + 1e-8) / (c1 + 1e-8)) END AS log_return
FROM b
