-- ln(next close) - ln(close), clipped to +-0.2; NULL on each ticker's last row.
WITH b AS (
  SELECT ticker, date, CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         lead(CASE WHEN isfinite(close) THEN close::DOUBLE END)
           OVER (PARTITION BY ticker ORDER BY date) AS cn
  FROM daily_bars)
SELECT ticker, date,
  CASE WHEN c > 0 AND cn > 0 THEN least(greatest(ln(cn) - ln(c), -0.2), 0.2) END
    AS target_log_return_1d
FROM b
