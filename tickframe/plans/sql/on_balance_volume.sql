-- Running sum of volume, negated on rows whose close fell; NULL from the first missing input on.
WITH b AS (
  SELECT ticker, date,
         CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         CASE WHEN isfinite(volume) THEN volume::DOUBLE END AS v,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM daily_bars),
t AS (
  SELECT *, lag(c) OVER (PARTITION BY ticker ORDER BY date) AS c1 FROM b),
u AS (
  SELECT ticker, date,
         CASE WHEN rn > 1 AND c < c1 THEN -v ELSE v END AS signed,
         CASE WHEN v IS NULL OR (rn > 1 AND (c IS NULL OR c1 IS NULL)) THEN 1 ELSE 0 END AS bad
  FROM t)
SELECT ticker, date,
  CASE WHEN max(bad) OVER w = 0 THEN sum(signed) OVER w END AS obv
FROM u WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
