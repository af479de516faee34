-- Per feed value column over distinct messages: nulls, NaNs, +inf, -inf, finite values <= 0.
WITH m AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS k FROM bar_feed) WHERE k = 1),
u AS (
  SELECT 'open' AS column_name, 1 AS pos, open AS x FROM m UNION ALL
  SELECT 'high', 2, high FROM m UNION ALL
  SELECT 'low', 3, low FROM m UNION ALL
  SELECT 'close', 4, close FROM m UNION ALL
  SELECT 'adj_close', 5, adj_close FROM m UNION ALL
  SELECT 'volume', 6, volume FROM m)
SELECT column_name,
  count(*) FILTER (WHERE x IS NULL) AS nulls,
  count(*) FILTER (WHERE isnan(x)) AS nans,
  count(*) FILTER (WHERE x = 'inf'::DOUBLE) AS pos_inf,
  count(*) FILTER (WHERE x = '-inf'::DOUBLE) AS neg_inf,
  count(*) FILTER (WHERE isfinite(x) AND x <= 0) AS non_positive
FROM u GROUP BY column_name, pos ORDER BY pos
