-- ATR(14): row 14 is the mean true range of rows 1-14, then atr = (13 atr + TR) / 14.
WITH RECURSIVE b0 AS (
  SELECT ticker, date,
         CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         CASE WHEN isfinite(high) THEN high::DOUBLE END AS h,
         CASE WHEN isfinite(low) THEN low::DOUBLE END AS l,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM daily_bars),
b1 AS (
  SELECT *, lag(c) OVER (PARTITION BY ticker ORDER BY date) AS c1 FROM b0),
b2 AS (
  SELECT *, CASE WHEN rn = 1 THEN h - l
                 WHEN h IS NOT NULL AND l IS NOT NULL AND c1 IS NOT NULL
                 THEN greatest(h - l, abs(h - c1), abs(l - c1)) END AS tr
  FROM b1),
b AS (
  SELECT *, CASE WHEN count(tr) OVER w = 14 THEN avg(tr) OVER w END AS seed
  FROM b2 WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
r AS (
  SELECT ticker, rn, date, seed AS atr, (seed IS NULL) AS bad FROM b WHERE rn = 14
  UNION ALL
  SELECT b.ticker, b.rn, b.date, (13 * r.atr + b.tr) / 14, r.bad OR b.tr IS NULL
  FROM r JOIN b ON b.ticker = r.ticker AND b.rn = r.rn + 1)
SELECT b.ticker, b.date, CASE WHEN NOT r.bad THEN r.atr END AS atr_14
FROM b LEFT JOIN r ON r.ticker = b.ticker AND r.rn = b.rn
