-- MACD = EMA12 - EMA26 from row 26; signal seeded with MACD on row 26, a = 0.2, shown from row 34.
WITH RECURSIVE b AS (
  SELECT ticker, date, CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM daily_bars),
r AS (
  SELECT ticker, rn, date, c AS s12, c AS s26, NULL::DOUBLE AS sig, (c IS NULL) AS bad
  FROM b WHERE rn = 1
  UNION ALL
  SELECT ticker, rn, date, s12, s26,
         CASE WHEN rn = 26 THEN s12 - s26
              WHEN rn > 26 THEN 0.8 * prev_sig + 0.2 * (s12 - s26) END,
         bad
  FROM (
    SELECT b.ticker, b.rn, b.date,
           (1 - 2.0 / 13) * r.s12 + (2.0 / 13) * b.c AS s12,
           (1 - 2.0 / 27) * r.s26 + (2.0 / 27) * b.c AS s26,
           r.sig AS prev_sig, r.bad OR b.c IS NULL AS bad
    FROM r JOIN b ON b.ticker = r.ticker AND b.rn = r.rn + 1) t)
SELECT ticker, date,
  CASE WHEN rn >= 26 AND NOT bad THEN s12 - s26 END AS macd,
  CASE WHEN rn >= 34 AND NOT bad THEN sig END AS macd_signal
FROM r
