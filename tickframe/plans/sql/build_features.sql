-- The feature table: since 1990, tickers with 60+ rows, all 24 indicators, complete rows
-- only, then tickers keeping 100+ rows; floats stored as float.
WITH RECURSIVE
k AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS n
                 FROM daily_bars WHERE date >= DATE '1990-01-01')
  WHERE n >= 60),
b0 AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume, exchange,
         CASE WHEN isfinite(close) THEN close::DOUBLE END AS c,
         CASE WHEN isfinite(high) THEN high::DOUBLE END AS h,
         CASE WHEN isfinite(low) THEN low::DOUBLE END AS l,
         CASE WHEN isfinite(volume) THEN volume::DOUBLE END AS v,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM k),
b1 AS (
  SELECT *, lag(c) OVER o AS c1, lag(h) OVER o AS h1, lag(l) OVER o AS l1, lag(v) OVER o AS v1,
         lag(c, 10) OVER o AS c10
  FROM b0 WINDOW o AS (PARTITION BY ticker ORDER BY date)),
b2 AS (
  SELECT *,
    CASE WHEN rn = 1 THEN h - l
         WHEN h IS NOT NULL AND l IS NOT NULL AND c1 IS NOT NULL
         THEN greatest(h - l, abs(h - c1), abs(l - c1)) END AS tr,
    (h + l + c) / 3 AS tp, (h1 + l1 + c1) / 3 AS tp1,
    CASE WHEN c1 + 1e-8 <> 0 AND (c + 1e-8) / (c1 + 1e-8) > 0
         THEN ln((c + 1e-8) / (c1 + 1e-8)) END AS log_return,
    CASE WHEN c1 <> 0 THEN c / c1 - 1 END AS return_1d,
    CASE WHEN rn > 1 AND c < c1 THEN -v ELSE v END AS obv_x,
    CASE WHEN v IS NULL OR (rn > 1 AND (c IS NULL OR c1 IS NULL)) THEN 1 ELSE 0 END AS obv_bad,
    CASE WHEN c1 <> 0 THEN v * (c / c1 - 1) END AS vpt_x
  FROM b1),
b3 AS (
  SELECT *,
    CASE WHEN tp > tp1 THEN tp * v ELSE 0 END AS mf_pos,
    CASE WHEN tp < tp1 THEN tp * v ELSE 0 END AS mf_neg,
    CASE WHEN tp IS NOT NULL AND v IS NOT NULL AND (rn = 1 OR tp1 IS NOT NULL) THEN 1 ELSE 0 END AS mf_ok,
    CASE WHEN rn >= 2 AND (vpt_x IS NULL OR NOT isfinite(vpt_x)) THEN 1 ELSE 0 END AS vpt_bad
  FROM b2),
w1 AS (
  SELECT *,
    CASE WHEN count(c) OVER w20 = 20 THEN avg(c) OVER w20 END AS sma_20,
    CASE WHEN count(c) OVER w50 = 50 THEN avg(c) OVER w50 END AS sma_50,
    CASE WHEN count(c) OVER w20 = 20 THEN stddev_pop(c) OVER w20 END AS bb_s,
    CASE WHEN count(h) OVER w14 = 14 AND count(l) OVER w14 = 14 AND c IS NOT NULL
              AND max(h) OVER w14 <> min(l) OVER w14
         THEN 100 * (c - min(l) OVER w14) / (max(h) OVER w14 - min(l) OVER w14) END AS stoch_k,
    CASE WHEN count(v) OVER w20 = 20 THEN (v - avg(v) OVER w20) / (stddev_samp(v) OVER w20 + 1e-8) END AS volume_z,
    CASE WHEN count(log_return) OVER w5 = 5 THEN stddev_samp(log_return) OVER w5 END AS volatility_5,
    CASE WHEN count(log_return) OVER w20 = 20 THEN stddev_samp(log_return) OVER w20 END AS volatility_20,
    CASE WHEN max(obv_bad) OVER run = 0 THEN sum(obv_x) OVER run END AS obv,
    CASE WHEN rn >= 2 AND max(vpt_bad) OVER run = 0 THEN sum(vpt_x) OVER run END AS vpt,
    sum(mf_ok) OVER w14 AS mf_n, sum(mf_pos) OVER w14 AS mf_p, sum(mf_neg) OVER w14 AS mf_q,
    CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr_seed
  FROM b3
  WINDOW w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
w2 AS (
  SELECT *,
    CASE WHEN count(stoch_k) OVER w3 = 3 THEN avg(stoch_k) OVER w3 END AS stoch_d
  FROM w1 WINDOW w3 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
r AS (
  SELECT ticker, rn, c AS s12, c AS s26, NULL::DOUBLE AS sig, 0.0::DOUBLE AS gg, 0.0::DOUBLE AS ll,
         CASE WHEN rn = 14 THEN atr_seed END AS atr,
         (c IS NULL) AS bad_c, FALSE AS bad_d, FALSE AS bad_tr
  FROM w2 WHERE rn = 1
  UNION ALL
  SELECT ticker, rn, s12, s26,
         CASE WHEN rn = 26 THEN s12 - s26 WHEN rn > 26 THEN 0.8 * prev_sig + 0.2 * (s12 - s26) END,
         gg, ll, atr, bad_c, bad_d, bad_tr
  FROM (
    SELECT w.ticker, w.rn,
           (1 - 2.0 / 13) * r.s12 + (2.0 / 13) * w.c AS s12,
           (1 - 2.0 / 27) * r.s26 + (2.0 / 27) * w.c AS s26,
           r.sig AS prev_sig,
           (13.0 / 14) * r.gg + greatest(w.c - w.c1, 0) / 14 AS gg,
           (13.0 / 14) * r.ll + greatest(w.c1 - w.c, 0) / 14 AS ll,
           CASE WHEN w.rn = 14 THEN w.atr_seed WHEN w.rn > 14 THEN (13 * r.atr + w.tr) / 14 END AS atr,
           r.bad_c OR w.c IS NULL AS bad_c,
           r.bad_d OR (w.c - w.c1) IS NULL AS bad_d,
           r.bad_tr OR (w.rn = 14 AND w.atr_seed IS NULL) OR (w.rn > 14 AND w.tr IS NULL) AS bad_tr
    FROM r JOIN w2 w ON w.ticker = r.ticker AND w.rn = r.rn + 1) t),
ind AS (
  SELECT w.ticker, w.date, w.open, w.high, w.low, w.close, w.adj_close, w.volume, w.exchange,
    w.sma_20, w.sma_50,
    CASE WHEN w.rn >= 12 AND NOT r.bad_c THEN r.s12 END AS ema_12,
    CASE WHEN w.rn >= 26 AND NOT r.bad_c THEN r.s26 END AS ema_26,
    CASE WHEN w.rn >= 26 AND NOT r.bad_c THEN r.s12 - r.s26 END AS macd,
    CASE WHEN w.rn >= 34 AND NOT r.bad_c THEN r.sig END AS macd_signal,
    CASE WHEN w.rn >= 14 AND NOT r.bad_d THEN
      CASE WHEN r.ll = 0 THEN 100.0 ELSE 100 - 100 / (1 + r.gg / r.ll) END END AS rsi_14,
    w.stoch_k, w.stoch_d,
    CASE WHEN w.c10 <> 0 THEN 100 * (w.c - w.c10) / w.c10 END AS roc,
    CASE WHEN w.rn >= 14 AND NOT r.bad_tr THEN r.atr END AS atr_14,
    w.sma_20 + 2 * w.bb_s AS bollinger_h, w.sma_20 - 2 * w.bb_s AS bollinger_l,
    CASE WHEN w.sma_20 <> 0 THEN 100 * (4 * w.bb_s) / w.sma_20 END AS bollinger_w,
    w.obv,
    CASE WHEN w.mf_n < 14 OR w.mf_p + w.mf_q = 0 THEN NULL WHEN w.mf_q = 0 THEN 100.0
         ELSE 100 * w.mf_p / (w.mf_p + w.mf_q) END AS mfi,
    w.vpt, w.return_1d, w.log_return, w.volatility_5, w.volatility_20,
    CASE WHEN w.c + 1e-8 <> 0 THEN (w.h - w.l) / (w.c + 1e-8) END AS price_range_pct,
    w.v - w.v1 AS volume_delta, w.volume_z
  FROM w2 w JOIN r ON r.ticker = w.ticker AND r.rn = w.rn),
complete AS (
  SELECT * FROM ind
  WHERE coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
        AND isfinite(adj_close) AND isfinite(volume) AND isfinite(sma_20) AND isfinite(sma_50)
        AND isfinite(ema_12) AND isfinite(ema_26) AND isfinite(macd) AND isfinite(macd_signal)
        AND isfinite(rsi_14) AND isfinite(stoch_k) AND isfinite(stoch_d) AND isfinite(roc)
        AND isfinite(atr_14) AND isfinite(bollinger_h) AND isfinite(bollinger_l)
        AND isfinite(bollinger_w) AND isfinite(obv) AND isfinite(mfi) AND isfinite(vpt)
        AND isfinite(return_1d) AND isfinite(log_return) AND isfinite(volatility_5)
        AND isfinite(volatility_20) AND isfinite(price_range_pct) AND isfinite(volume_delta)
        AND isfinite(volume_z), FALSE)
    AND ticker IS NOT NULL AND date IS NOT NULL AND exchange IS NOT NULL)
SELECT ticker, date, open, high, low, close, adj_close, volume, exchange,
  sma_20::FLOAT AS sma_20, sma_50::FLOAT AS sma_50, ema_12::FLOAT AS ema_12, ema_26::FLOAT AS ema_26,
  macd::FLOAT AS macd, macd_signal::FLOAT AS macd_signal, rsi_14::FLOAT AS rsi_14,
  stoch_k::FLOAT AS stoch_k, stoch_d::FLOAT AS stoch_d, roc::FLOAT AS roc, atr_14::FLOAT AS atr_14,
  bollinger_h::FLOAT AS bollinger_h, bollinger_l::FLOAT AS bollinger_l,
  bollinger_w::FLOAT AS bollinger_w, obv::FLOAT AS obv, mfi::FLOAT AS mfi, vpt::FLOAT AS vpt,
  return_1d::FLOAT AS return_1d, log_return::FLOAT AS log_return,
  volatility_5::FLOAT AS volatility_5, volatility_20::FLOAT AS volatility_20,
  price_range_pct::FLOAT AS price_range_pct, volume_delta::FLOAT AS volume_delta,
  volume_z::FLOAT AS volume_z
FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS kept FROM complete)
WHERE kept >= 100
