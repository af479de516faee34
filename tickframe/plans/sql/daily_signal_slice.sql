-- Since 1990, tickers with 60+ rows: sma_20, volatility_20 and the clipped label, complete rows.
WITH k AS (
  SELECT * FROM daily_bars WHERE date >= DATE '1990-01-01'),
g AS (
  SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM k),
b AS (
  SELECT ticker, date, CASE WHEN isfinite(close) THEN close::DOUBLE END AS c FROM g WHERE n >= 60),
t AS (
  SELECT *, lag(c) OVER o AS c1, lead(c) OVER o AS cn
  FROM b WINDOW o AS (PARTITION BY ticker ORDER BY date)),
r AS (
  SELECT *, CASE WHEN c1 + 1e-8 <> 0 AND (c + 1e-8) / (c1 + 1e-8) > 0
                 THEN ln((c + 1e-8) / (c1 + 1e-8)) END AS lr
  FROM t),
s AS (
  SELECT ticker, date,
    CASE WHEN count(c) OVER w = 20 THEN avg(c) OVER w END AS sma_20,
    CASE WHEN count(lr) OVER w = 20 THEN stddev_samp(lr) OVER w END AS volatility_20,
    CASE WHEN c > 0 AND cn > 0 THEN least(greatest(ln(cn) - ln(c), -0.2), 0.2) END
      AS target_log_return_1d
  FROM r WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT * FROM s
WHERE isfinite(sma_20) AND isfinite(volatility_20) AND isfinite(target_log_return_1d)
