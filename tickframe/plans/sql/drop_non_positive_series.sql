-- All bars of tickers without any close at or below zero.
SELECT ticker, date, open, high, low, close, adj_close, volume, exchange
FROM daily_bars WHERE ticker NOT IN (SELECT ticker FROM daily_bars WHERE close <= 0)
