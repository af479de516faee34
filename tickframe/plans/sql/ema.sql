-- EMA by direct recursion along each ticker's rows: s1 = close, s = (1 - a) s + a close.
WITH RECURSIVE b AS (
  SELECT ticker, date, CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM daily_bars),
r AS (
  SELECT ticker, rn, date, c AS s12, c AS s26, (c IS NULL) AS bad FROM b WHERE rn = 1
  UNION ALL
  SELECT b.ticker, b.rn, b.date,
         (1 - 2.0 / 13) * r.s12 + (2.0 / 13) * b.c,
         (1 - 2.0 / 27) * r.s26 + (2.0 / 27) * b.c,
         r.bad OR b.c IS NULL
  FROM r JOIN b ON b.ticker = r.ticker AND b.rn = r.rn + 1)
SELECT ticker, date,
  CASE WHEN rn >= 12 AND NOT bad THEN s12 END AS ema_12,
  CASE WHEN rn >= 26 AND NOT bad THEN s26 END AS ema_26
FROM r
