-- Rows, distinct tickers, date range and column count of the bar panel.
SELECT count(*) AS total_rows, count(DISTINCT ticker) AS tickers,
       min(date) AS min_date, max(date) AS max_date, 9 AS n_columns
FROM daily_bars
