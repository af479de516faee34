-- Distinct messages breaking a rule, with the first rule broken.
-- Values pass through text (exact for doubles): Parquet statistics omit NaN, and
-- DuckDB would otherwise rule out NaN from them.
WITH m AS (
  SELECT * REPLACE (open::VARCHAR::DOUBLE AS open, high::VARCHAR::DOUBLE AS high,
                    low::VARCHAR::DOUBLE AS low, close::VARCHAR::DOUBLE AS close,
                    adj_close::VARCHAR::DOUBLE AS adj_close, volume::VARCHAR::DOUBLE AS volume)
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS k FROM bar_feed) WHERE k = 1),
r AS (
  SELECT msg_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, trade_date,
    CASE WHEN coalesce(isnan(open), TRUE) OR coalesce(isnan(high), TRUE) OR coalesce(isnan(low), TRUE)
              OR coalesce(isnan(close), TRUE) OR coalesce(isnan(volume), TRUE) THEN 'missing_value'
         WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
         WHEN high < low THEN 'inverted_range'
         WHEN volume < 0 THEN 'negative_volume' END AS reason
  FROM m)
SELECT * FROM r WHERE reason IS NOT NULL
