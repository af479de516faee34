-- The first 20 distinct tickers in code-point order, ranked from 1.
SELECT row_number() OVER (ORDER BY ticker) AS rank, ticker
FROM (SELECT DISTINCT ticker FROM daily_bars ORDER BY ticker LIMIT 20)
