-- Bars dated on or after 1990-01-01.
SELECT ticker, date, open, high, low, close, adj_close, volume, exchange
FROM daily_bars WHERE date >= DATE '1990-01-01'
