-- Each message once: rows sharing a msg_id are copies, any one of them stands for it.
SELECT msg_id, ticker, exchange, trade_date, event_time, received_at,
       open, high, low, close, adj_close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS k FROM bar_feed)
WHERE k = 1
