-- Money flow index over 14 rows from typical-price money flow.
WITH b AS (
  SELECT ticker, date,
         (CASE WHEN isfinite(high) THEN high::DOUBLE END
          + CASE WHEN isfinite(low) THEN low::DOUBLE END
          + CASE WHEN isfinite(close) THEN close::DOUBLE END) / 3 AS tp,
         CASE WHEN isfinite(volume) THEN volume::DOUBLE END AS v,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM daily_bars),
t AS (
  SELECT *, lag(tp) OVER (PARTITION BY ticker ORDER BY date) AS tp1 FROM b),
f AS (
  SELECT ticker, date,
         CASE WHEN tp > tp1 THEN tp * v ELSE 0 END AS pos,
         CASE WHEN tp < tp1 THEN tp * v ELSE 0 END AS neg,
         CASE WHEN tp IS NOT NULL AND v IS NOT NULL AND (rn = 1 OR tp1 IS NOT NULL) THEN 1 ELSE 0 END AS ok
  FROM t),
s AS (
  SELECT ticker, date, sum(ok) OVER w AS n_ok, sum(pos) OVER w AS p, sum(neg) OVER w AS n
  FROM f WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT ticker, date,
  CASE WHEN n_ok < 14 OR p + n = 0 THEN NULL WHEN n = 0 THEN 100.0 ELSE 100 * p / (p + n) END AS mfi
FROM s
