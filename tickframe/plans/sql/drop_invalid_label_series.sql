-- Tickers whose raw next-row log return is finite on every row but the last, with that return.
WITH b AS (
  SELECT *, lead(close::DOUBLE) OVER (PARTITION BY ticker ORDER BY date) AS cn FROM daily_bars),
r AS (
  SELECT *, CASE WHEN close > 0 AND cn > 0 AND isfinite(close) AND isfinite(cn)
                 THEN ln(cn) - ln(close::DOUBLE) END AS raw
  FROM b)
SELECT ticker, date, open, high, low, close, adj_close, volume, exchange,
       raw AS target_log_return_1d
FROM r
WHERE ticker NOT IN (SELECT ticker FROM r WHERE cn IS NOT NULL AND raw IS NULL)
