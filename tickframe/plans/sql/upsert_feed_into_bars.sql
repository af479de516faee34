-- The bar panel with each valid final feed bar replacing or adding its ticker-day.
-- Values pass through text (exact for doubles): Parquet statistics omit NaN, and
-- DuckDB would otherwise rule out NaN from them.
WITH m AS (
  SELECT * REPLACE (open::VARCHAR::DOUBLE AS open, high::VARCHAR::DOUBLE AS high,
                    low::VARCHAR::DOUBLE AS low, close::VARCHAR::DOUBLE AS close,
                    adj_close::VARCHAR::DOUBLE AS adj_close, volume::VARCHAR::DOUBLE AS volume)
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS k FROM bar_feed) WHERE k = 1),
n AS (
  SELECT *, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS nt FROM m),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY nt, trade_date ORDER BY event_time DESC, msg_id DESC) AS rk
    FROM n) WHERE rk = 1),
v AS (
  SELECT * FROM f
  WHERE NOT (coalesce(isnan(open), TRUE) OR coalesce(isnan(high), TRUE) OR coalesce(isnan(low), TRUE)
             OR coalesce(isnan(close), TRUE) OR coalesce(isnan(volume), TRUE))
    AND NOT (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)
    AND NOT high < low AND NOT volume < 0
    AND NOT coalesce(isnan(adj_close), TRUE))
SELECT v.nt AS ticker, v.trade_date AS date, v.open::FLOAT AS open, v.high::FLOAT AS high,
       v.low::FLOAT AS low, v.close::FLOAT AS close, v.adj_close::FLOAT AS adj_close,
       v.volume::FLOAT AS volume, coalesce(v.exchange, d.exchange) AS exchange
FROM v LEFT JOIN daily_bars d ON d.ticker = v.nt AND d.date = v.trade_date
UNION ALL
SELECT ticker, date, open, high, low, close, adj_close, volume, exchange
FROM daily_bars d
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.nt = d.ticker AND v.trade_date = d.date)
