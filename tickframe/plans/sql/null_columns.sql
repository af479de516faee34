-- Missing values (NULL, or NaN for floating columns) per feed column, in table order.
WITH c AS (
  SELECT
    count(*) FILTER (WHERE msg_id IS NULL) AS msg_id,
    count(*) FILTER (WHERE ticker IS NULL) AS ticker,
    count(*) FILTER (WHERE exchange IS NULL) AS exchange,
    count(*) FILTER (WHERE trade_date IS NULL) AS trade_date,
    count(*) FILTER (WHERE event_time IS NULL) AS event_time,
    count(*) FILTER (WHERE received_at IS NULL) AS received_at,
    count(*) FILTER (WHERE coalesce(isnan(open), TRUE)) AS open,
    count(*) FILTER (WHERE coalesce(isnan(high), TRUE)) AS high,
    count(*) FILTER (WHERE coalesce(isnan(low), TRUE)) AS low,
    count(*) FILTER (WHERE coalesce(isnan(close), TRUE)) AS close,
    count(*) FILTER (WHERE coalesce(isnan(adj_close), TRUE)) AS adj_close,
    count(*) FILTER (WHERE coalesce(isnan(volume), TRUE)) AS volume
  FROM bar_feed)
SELECT 'msg_id' AS column_name, 1 AS position, msg_id AS missing FROM c UNION ALL
SELECT 'ticker', 2, ticker FROM c UNION ALL
SELECT 'exchange', 3, exchange FROM c UNION ALL
SELECT 'trade_date', 4, trade_date FROM c UNION ALL
SELECT 'event_time', 5, event_time FROM c UNION ALL
SELECT 'received_at', 6, received_at FROM c UNION ALL
SELECT 'open', 7, open FROM c UNION ALL
SELECT 'high', 8, high FROM c UNION ALL
SELECT 'low', 9, low FROM c UNION ALL
SELECT 'close', 10, close FROM c UNION ALL
SELECT 'adj_close', 11, adj_close FROM c UNION ALL
SELECT 'volume', 12, volume FROM c
