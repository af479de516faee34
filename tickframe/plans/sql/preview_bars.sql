-- The first 5 bars by ticker and date.
SELECT ticker, date, open, high, low, close, adj_close, volume, exchange
FROM daily_bars ORDER BY ticker, date LIMIT 5
