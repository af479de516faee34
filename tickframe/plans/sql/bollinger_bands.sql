-- Mean +- 2 population deviations of 20 closes, and the width in percent of the mean.
WITH b AS (
  SELECT ticker, date, CASE WHEN isfinite(close) THEN close::DOUBLE END AS c FROM daily_bars),
s AS (
  SELECT ticker, date,
         CASE WHEN count(c) OVER w = 20 THEN avg(c) OVER w END AS m,
         CASE WHEN count(c) OVER w = 20 THEN stddev_pop(c) OVER w END AS sd
  FROM b WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, date, m + 2 * sd AS bollinger_h, m - 2 * sd AS bollinger_l,
       CASE WHEN m <> 0 THEN 100 * ((m + 2 * sd) - (m - 2 * sd)) / m END AS bollinger_w
FROM s
