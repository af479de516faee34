-- All bars of tickers whose six values are finite on every row.
SELECT ticker, date, open, high, low, close, adj_close, volume, exchange
FROM daily_bars
WHERE ticker NOT IN (
  SELECT ticker FROM daily_bars
  WHERE NOT (coalesce(isfinite(open), FALSE) AND coalesce(isfinite(high), FALSE)
             AND coalesce(isfinite(low), FALSE) AND coalesce(isfinite(close), FALSE)
             AND coalesce(isfinite(adj_close), FALSE) AND coalesce(isfinite(volume), FALSE)))
