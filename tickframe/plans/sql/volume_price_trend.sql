-- Running sum from row 2 of volume (close / previous close - 1); a bad term ends the series.
WITH b AS (
  SELECT ticker, date,
         CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         CASE WHEN isfinite(volume) THEN volume::DOUBLE END AS v,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM daily_bars),
t AS (
  SELECT *, lag(c) OVER (PARTITION BY ticker ORDER BY date) AS c1 FROM b),
u AS (
  SELECT ticker, date, rn,
         CASE WHEN c1 <> 0 THEN v * (c / c1 - 1) END AS term
  FROM t),
w AS (
  SELECT ticker, date, rn, term,
         CASE WHEN rn >= 2 AND (term IS NULL OR NOT isfinite(term)) THEN 1 ELSE 0 END AS bad
  FROM u)
SELECT ticker, date,
  CASE WHEN rn >= 2 AND max(bad) OVER run = 0 THEN sum(term) OVER run END AS vpt
FROM w WINDOW run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
