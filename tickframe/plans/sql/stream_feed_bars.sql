-- Per normalised ticker and trade date: the latest distinct message by event time
-- (ties: larger msg_id) as delivered, and the number of distinct messages.
-- Values pass through text (exact for doubles): Parquet statistics omit NaN, and
-- DuckDB would otherwise rule out NaN from them.
WITH m AS (
  SELECT * REPLACE (open::VARCHAR::DOUBLE AS open, high::VARCHAR::DOUBLE AS high,
                    low::VARCHAR::DOUBLE AS low, close::VARCHAR::DOUBLE AS close,
                    adj_close::VARCHAR::DOUBLE AS adj_close, volume::VARCHAR::DOUBLE AS volume)
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS k FROM bar_feed) WHERE k = 1),
n AS (
  SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS nt FROM m),
r AS (
  SELECT *, row_number() OVER (PARTITION BY nt, trade_date ORDER BY event_time DESC, msg_id DESC) AS rk,
         count(*) OVER (PARTITION BY nt, trade_date) AS n_messages
  FROM n)
SELECT nt AS ticker, trade_date, exchange, open, high, low, close, adj_close, volume,
       event_time, msg_id, n_messages
FROM r WHERE rk = 1
