-- Bars whose six values are finite and whose other columns are present.
SELECT ticker, date, open, high, low, close, adj_close, volume, exchange
FROM daily_bars
WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND isfinite(adj_close) AND isfinite(volume)
  AND ticker IS NOT NULL AND date IS NOT NULL AND exchange IS NOT NULL
