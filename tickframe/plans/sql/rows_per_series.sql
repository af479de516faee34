-- Minimum, median (mean of the middle two, truncated) and maximum bars per ticker.
WITH c AS (SELECT ticker, count(*) AS n FROM daily_bars GROUP BY ticker)
SELECT count(*) AS tickers, min(n) AS min_rows,
       floor(quantile_cont(n, 0.5))::BIGINT AS median_rows, max(n) AS max_rows
FROM c
