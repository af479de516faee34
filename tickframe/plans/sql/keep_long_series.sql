-- All bars of tickers with at least 100 bars.
SELECT ticker, date, open, high, low, close, adj_close, volume, exchange
FROM daily_bars WHERE ticker IN (SELECT ticker FROM daily_bars GROUP BY ticker HAVING count(*) >= 100)
