-- Distinct messages per normalised ticker and UTC hour of event time.
-- Values pass through text (exact for doubles): Parquet statistics omit NaN, and
-- DuckDB would otherwise rule out NaN from them.
WITH m AS (
  SELECT * REPLACE (open::VARCHAR::DOUBLE AS open, high::VARCHAR::DOUBLE AS high,
                    low::VARCHAR::DOUBLE AS low, close::VARCHAR::DOUBLE AS close,
                    adj_close::VARCHAR::DOUBLE AS adj_close, volume::VARCHAR::DOUBLE AS volume)
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS k FROM bar_feed) WHERE k = 1)
SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
       date_trunc('hour', event_time) AS window_start,
       count(*) AS messages, min(event_time) AS first_event, max(event_time) AS last_event,
       max(CASE WHEN NOT isnan(volume) THEN volume END) AS max_volume
FROM m GROUP BY 1, 2
