-- RSI(14): Wilder-smoothed gains G and losses L seeded with 0 on row 1; 100 when L = 0.
WITH RECURSIVE b0 AS (
  SELECT ticker, date, CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM daily_bars),
b AS (
  SELECT *, c - lag(c) OVER (PARTITION BY ticker ORDER BY date) AS d FROM b0),
r AS (
  SELECT ticker, rn, date, 0.0::DOUBLE AS g, 0.0::DOUBLE AS l, FALSE AS bad FROM b WHERE rn = 1
  UNION ALL
  SELECT b.ticker, b.rn, b.date,
         (13.0 / 14) * r.g + greatest(b.d, 0) / 14,
         (13.0 / 14) * r.l + greatest(-b.d, 0) / 14,
         r.bad OR b.d IS NULL
  FROM r JOIN b ON b.ticker = r.ticker AND b.rn = r.rn + 1)
SELECT ticker, date,
  CASE WHEN rn >= 14 AND NOT bad THEN
    CASE WHEN l = 0 THEN 100.0 ELSE 100 - 100 / (1 + g / l) END END AS rsi_14
FROM r
