-- Distinct messages received more than 3600 seconds after their event time.
WITH m AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS k FROM bar_feed) WHERE k = 1)
SELECT msg_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, trade_date,
       event_time, received_at,
       (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS delay_seconds
FROM m
WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000::BIGINT
