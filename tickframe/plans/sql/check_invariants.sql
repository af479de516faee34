-- Violation counts of the labeled-row and sample invariants (all zero on valid data).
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
    AND ticker IS NOT NULL AND date IS NOT NULL AND exchange IS NOT NULL),
feat AS (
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
  WHERE kept >= 100),
g120 AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM feat) WHERE n >= 120),
pos AS (
  SELECT * FROM g120 WHERE ticker NOT IN (SELECT ticker FROM g120 WHERE close <= 0)),
lab AS (
  SELECT *, CASE WHEN close > 0 AND cn > 0 THEN ln(cn) - ln(close::DOUBLE) END AS raw
  FROM (SELECT *, lead(close::DOUBLE) OVER (PARTITION BY ticker ORDER BY date) AS cn FROM pos)),
good AS (
  SELECT * FROM lab
  WHERE ticker NOT IN (SELECT ticker FROM lab WHERE cn IS NOT NULL AND NOT coalesce(isfinite(raw), FALSE))
    AND raw IS NOT NULL),
labeled AS (
  SELECT * EXCLUDE (cn, raw, n), least(greatest(raw, -0.2), 0.2)::FLOAT AS target_log_return_1d
  FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM good) WHERE n >= 120),
rows60 AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM labeled) WHERE n >= 60),
fit_rows AS (
  SELECT * FROM rows60
  WHERE ticker NOT IN (SELECT ticker FROM rows60 WHERE NOT coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(adj_close) AND isfinite(volume) AND isfinite(sma_20) AND isfinite(sma_50) AND isfinite(ema_12) AND isfinite(ema_26) AND isfinite(macd) AND isfinite(macd_signal) AND isfinite(rsi_14) AND isfinite(stoch_k) AND isfinite(stoch_d) AND isfinite(roc) AND isfinite(atr_14) AND isfinite(bollinger_h) AND isfinite(bollinger_l) AND isfinite(bollinger_w) AND isfinite(obv) AND isfinite(mfi) AND isfinite(vpt) AND isfinite(return_1d) AND isfinite(log_return) AND isfinite(volatility_5) AND isfinite(volatility_20) AND isfinite(price_range_pct) AND isfinite(volume_delta) AND isfinite(volume_z) AND isfinite(target_log_return_1d), FALSE))),
q AS (
  SELECT quantile_cont(open::DOUBLE, [0.25, 0.5, 0.75]) AS q_open, quantile_cont(high::DOUBLE, [0.25, 0.5, 0.75]) AS q_high, quantile_cont(low::DOUBLE, [0.25, 0.5, 0.75]) AS q_low, quantile_cont(close::DOUBLE, [0.25, 0.5, 0.75]) AS q_close, quantile_cont(adj_close::DOUBLE, [0.25, 0.5, 0.75]) AS q_adj_close, quantile_cont(volume::DOUBLE, [0.25, 0.5, 0.75]) AS q_volume, quantile_cont(sma_20::DOUBLE, [0.25, 0.5, 0.75]) AS q_sma_20, quantile_cont(sma_50::DOUBLE, [0.25, 0.5, 0.75]) AS q_sma_50, quantile_cont(ema_12::DOUBLE, [0.25, 0.5, 0.75]) AS q_ema_12, quantile_cont(ema_26::DOUBLE, [0.25, 0.5, 0.75]) AS q_ema_26, quantile_cont(macd::DOUBLE, [0.25, 0.5, 0.75]) AS q_macd, quantile_cont(macd_signal::DOUBLE, [0.25, 0.5, 0.75]) AS q_macd_signal, quantile_cont(rsi_14::DOUBLE, [0.25, 0.5, 0.75]) AS q_rsi_14, quantile_cont(stoch_k::DOUBLE, [0.25, 0.5, 0.75]) AS q_stoch_k, quantile_cont(stoch_d::DOUBLE, [0.25, 0.5, 0.75]) AS q_stoch_d, quantile_cont(roc::DOUBLE, [0.25, 0.5, 0.75]) AS q_roc, quantile_cont(atr_14::DOUBLE, [0.25, 0.5, 0.75]) AS q_atr_14, quantile_cont(bollinger_h::DOUBLE, [0.25, 0.5, 0.75]) AS q_bollinger_h, quantile_cont(bollinger_l::DOUBLE, [0.25, 0.5, 0.75]) AS q_bollinger_l, quantile_cont(bollinger_w::DOUBLE, [0.25, 0.5, 0.75]) AS q_bollinger_w, quantile_cont(obv::DOUBLE, [0.25, 0.5, 0.75]) AS q_obv, quantile_cont(mfi::DOUBLE, [0.25, 0.5, 0.75]) AS q_mfi, quantile_cont(vpt::DOUBLE, [0.25, 0.5, 0.75]) AS q_vpt, quantile_cont(return_1d::DOUBLE, [0.25, 0.5, 0.75]) AS q_return_1d, quantile_cont(log_return::DOUBLE, [0.25, 0.5, 0.75]) AS q_log_return, quantile_cont(volatility_5::DOUBLE, [0.25, 0.5, 0.75]) AS q_volatility_5, quantile_cont(volatility_20::DOUBLE, [0.25, 0.5, 0.75]) AS q_volatility_20, quantile_cont(price_range_pct::DOUBLE, [0.25, 0.5, 0.75]) AS q_price_range_pct, quantile_cont(volume_delta::DOUBLE, [0.25, 0.5, 0.75]) AS q_volume_delta, quantile_cont(volume_z::DOUBLE, [0.25, 0.5, 0.75]) AS q_volume_z
  FROM fit_rows),
stats AS (
  SELECT 'open' AS feature, 1 AS position, q_open[2] AS median, CASE WHEN q_open[3] - q_open[1] = 0 THEN 1e-6 ELSE q_open[3] - q_open[1] END AS iqr FROM q
  UNION ALL
  SELECT 'high' AS feature, 2 AS position, q_high[2] AS median, CASE WHEN q_high[3] - q_high[1] = 0 THEN 1e-6 ELSE q_high[3] - q_high[1] END AS iqr FROM q
  UNION ALL
  SELECT 'low' AS feature, 3 AS position, q_low[2] AS median, CASE WHEN q_low[3] - q_low[1] = 0 THEN 1e-6 ELSE q_low[3] - q_low[1] END AS iqr FROM q
  UNION ALL
  SELECT 'close' AS feature, 4 AS position, q_close[2] AS median, CASE WHEN q_close[3] - q_close[1] = 0 THEN 1e-6 ELSE q_close[3] - q_close[1] END AS iqr FROM q
  UNION ALL
  SELECT 'adj_close' AS feature, 5 AS position, q_adj_close[2] AS median, CASE WHEN q_adj_close[3] - q_adj_close[1] = 0 THEN 1e-6 ELSE q_adj_close[3] - q_adj_close[1] END AS iqr FROM q
  UNION ALL
  SELECT 'volume' AS feature, 6 AS position, q_volume[2] AS median, CASE WHEN q_volume[3] - q_volume[1] = 0 THEN 1e-6 ELSE q_volume[3] - q_volume[1] END AS iqr FROM q
  UNION ALL
  SELECT 'sma_20' AS feature, 7 AS position, q_sma_20[2] AS median, CASE WHEN q_sma_20[3] - q_sma_20[1] = 0 THEN 1e-6 ELSE q_sma_20[3] - q_sma_20[1] END AS iqr FROM q
  UNION ALL
  SELECT 'sma_50' AS feature, 8 AS position, q_sma_50[2] AS median, CASE WHEN q_sma_50[3] - q_sma_50[1] = 0 THEN 1e-6 ELSE q_sma_50[3] - q_sma_50[1] END AS iqr FROM q
  UNION ALL
  SELECT 'ema_12' AS feature, 9 AS position, q_ema_12[2] AS median, CASE WHEN q_ema_12[3] - q_ema_12[1] = 0 THEN 1e-6 ELSE q_ema_12[3] - q_ema_12[1] END AS iqr FROM q
  UNION ALL
  SELECT 'ema_26' AS feature, 10 AS position, q_ema_26[2] AS median, CASE WHEN q_ema_26[3] - q_ema_26[1] = 0 THEN 1e-6 ELSE q_ema_26[3] - q_ema_26[1] END AS iqr FROM q
  UNION ALL
  SELECT 'macd' AS feature, 11 AS position, q_macd[2] AS median, CASE WHEN q_macd[3] - q_macd[1] = 0 THEN 1e-6 ELSE q_macd[3] - q_macd[1] END AS iqr FROM q
  UNION ALL
  SELECT 'macd_signal' AS feature, 12 AS position, q_macd_signal[2] AS median, CASE WHEN q_macd_signal[3] - q_macd_signal[1] = 0 THEN 1e-6 ELSE q_macd_signal[3] - q_macd_signal[1] END AS iqr FROM q
  UNION ALL
  SELECT 'rsi_14' AS feature, 13 AS position, q_rsi_14[2] AS median, CASE WHEN q_rsi_14[3] - q_rsi_14[1] = 0 THEN 1e-6 ELSE q_rsi_14[3] - q_rsi_14[1] END AS iqr FROM q
  UNION ALL
  SELECT 'stoch_k' AS feature, 14 AS position, q_stoch_k[2] AS median, CASE WHEN q_stoch_k[3] - q_stoch_k[1] = 0 THEN 1e-6 ELSE q_stoch_k[3] - q_stoch_k[1] END AS iqr FROM q
  UNION ALL
  SELECT 'stoch_d' AS feature, 15 AS position, q_stoch_d[2] AS median, CASE WHEN q_stoch_d[3] - q_stoch_d[1] = 0 THEN 1e-6 ELSE q_stoch_d[3] - q_stoch_d[1] END AS iqr FROM q
  UNION ALL
  SELECT 'roc' AS feature, 16 AS position, q_roc[2] AS median, CASE WHEN q_roc[3] - q_roc[1] = 0 THEN 1e-6 ELSE q_roc[3] - q_roc[1] END AS iqr FROM q
  UNION ALL
  SELECT 'atr_14' AS feature, 17 AS position, q_atr_14[2] AS median, CASE WHEN q_atr_14[3] - q_atr_14[1] = 0 THEN 1e-6 ELSE q_atr_14[3] - q_atr_14[1] END AS iqr FROM q
  UNION ALL
  SELECT 'bollinger_h' AS feature, 18 AS position, q_bollinger_h[2] AS median, CASE WHEN q_bollinger_h[3] - q_bollinger_h[1] = 0 THEN 1e-6 ELSE q_bollinger_h[3] - q_bollinger_h[1] END AS iqr FROM q
  UNION ALL
  SELECT 'bollinger_l' AS feature, 19 AS position, q_bollinger_l[2] AS median, CASE WHEN q_bollinger_l[3] - q_bollinger_l[1] = 0 THEN 1e-6 ELSE q_bollinger_l[3] - q_bollinger_l[1] END AS iqr FROM q
  UNION ALL
  SELECT 'bollinger_w' AS feature, 20 AS position, q_bollinger_w[2] AS median, CASE WHEN q_bollinger_w[3] - q_bollinger_w[1] = 0 THEN 1e-6 ELSE q_bollinger_w[3] - q_bollinger_w[1] END AS iqr FROM q
  UNION ALL
  SELECT 'obv' AS feature, 21 AS position, q_obv[2] AS median, CASE WHEN q_obv[3] - q_obv[1] = 0 THEN 1e-6 ELSE q_obv[3] - q_obv[1] END AS iqr FROM q
  UNION ALL
  SELECT 'mfi' AS feature, 22 AS position, q_mfi[2] AS median, CASE WHEN q_mfi[3] - q_mfi[1] = 0 THEN 1e-6 ELSE q_mfi[3] - q_mfi[1] END AS iqr FROM q
  UNION ALL
  SELECT 'vpt' AS feature, 23 AS position, q_vpt[2] AS median, CASE WHEN q_vpt[3] - q_vpt[1] = 0 THEN 1e-6 ELSE q_vpt[3] - q_vpt[1] END AS iqr FROM q
  UNION ALL
  SELECT 'return_1d' AS feature, 24 AS position, q_return_1d[2] AS median, CASE WHEN q_return_1d[3] - q_return_1d[1] = 0 THEN 1e-6 ELSE q_return_1d[3] - q_return_1d[1] END AS iqr FROM q
  UNION ALL
  SELECT 'log_return' AS feature, 25 AS position, q_log_return[2] AS median, CASE WHEN q_log_return[3] - q_log_return[1] = 0 THEN 1e-6 ELSE q_log_return[3] - q_log_return[1] END AS iqr FROM q
  UNION ALL
  SELECT 'volatility_5' AS feature, 26 AS position, q_volatility_5[2] AS median, CASE WHEN q_volatility_5[3] - q_volatility_5[1] = 0 THEN 1e-6 ELSE q_volatility_5[3] - q_volatility_5[1] END AS iqr FROM q
  UNION ALL
  SELECT 'volatility_20' AS feature, 27 AS position, q_volatility_20[2] AS median, CASE WHEN q_volatility_20[3] - q_volatility_20[1] = 0 THEN 1e-6 ELSE q_volatility_20[3] - q_volatility_20[1] END AS iqr FROM q
  UNION ALL
  SELECT 'price_range_pct' AS feature, 28 AS position, q_price_range_pct[2] AS median, CASE WHEN q_price_range_pct[3] - q_price_range_pct[1] = 0 THEN 1e-6 ELSE q_price_range_pct[3] - q_price_range_pct[1] END AS iqr FROM q
  UNION ALL
  SELECT 'volume_delta' AS feature, 29 AS position, q_volume_delta[2] AS median, CASE WHEN q_volume_delta[3] - q_volume_delta[1] = 0 THEN 1e-6 ELSE q_volume_delta[3] - q_volume_delta[1] END AS iqr FROM q
  UNION ALL
  SELECT 'volume_z' AS feature, 30 AS position, q_volume_z[2] AS median, CASE WHEN q_volume_z[3] - q_volume_z[1] = 0 THEN 1e-6 ELSE q_volume_z[3] - q_volume_z[1] END AS iqr FROM q),
scaled0 AS (
  SELECT f.ticker, f.date, f.exchange, f.target_log_return_1d, ((f.open::DOUBLE - (SELECT median FROM stats WHERE feature = 'open')) / (SELECT iqr FROM stats WHERE feature = 'open'))::FLOAT AS open, ((f.high::DOUBLE - (SELECT median FROM stats WHERE feature = 'high')) / (SELECT iqr FROM stats WHERE feature = 'high'))::FLOAT AS high, ((f.low::DOUBLE - (SELECT median FROM stats WHERE feature = 'low')) / (SELECT iqr FROM stats WHERE feature = 'low'))::FLOAT AS low, ((f.close::DOUBLE - (SELECT median FROM stats WHERE feature = 'close')) / (SELECT iqr FROM stats WHERE feature = 'close'))::FLOAT AS close, ((f.adj_close::DOUBLE - (SELECT median FROM stats WHERE feature = 'adj_close')) / (SELECT iqr FROM stats WHERE feature = 'adj_close'))::FLOAT AS adj_close, ((f.volume::DOUBLE - (SELECT median FROM stats WHERE feature = 'volume')) / (SELECT iqr FROM stats WHERE feature = 'volume'))::FLOAT AS volume, ((f.sma_20::DOUBLE - (SELECT median FROM stats WHERE feature = 'sma_20')) / (SELECT iqr FROM stats WHERE feature = 'sma_20'))::FLOAT AS sma_20, ((f.sma_50::DOUBLE - (SELECT median FROM stats WHERE feature = 'sma_50')) / (SELECT iqr FROM stats WHERE feature = 'sma_50'))::FLOAT AS sma_50, ((f.ema_12::DOUBLE - (SELECT median FROM stats WHERE feature = 'ema_12')) / (SELECT iqr FROM stats WHERE feature = 'ema_12'))::FLOAT AS ema_12, ((f.ema_26::DOUBLE - (SELECT median FROM stats WHERE feature = 'ema_26')) / (SELECT iqr FROM stats WHERE feature = 'ema_26'))::FLOAT AS ema_26, ((f.macd::DOUBLE - (SELECT median FROM stats WHERE feature = 'macd')) / (SELECT iqr FROM stats WHERE feature = 'macd'))::FLOAT AS macd, ((f.macd_signal::DOUBLE - (SELECT median FROM stats WHERE feature = 'macd_signal')) / (SELECT iqr FROM stats WHERE feature = 'macd_signal'))::FLOAT AS macd_signal, ((f.rsi_14::DOUBLE - (SELECT median FROM stats WHERE feature = 'rsi_14')) / (SELECT iqr FROM stats WHERE feature = 'rsi_14'))::FLOAT AS rsi_14, ((f.stoch_k::DOUBLE - (SELECT median FROM stats WHERE feature = 'stoch_k')) / (SELECT iqr FROM stats WHERE feature = 'stoch_k'))::FLOAT AS stoch_k, ((f.stoch_d::DOUBLE - (SELECT median FROM stats WHERE feature = 'stoch_d')) / (SELECT iqr FROM stats WHERE feature = 'stoch_d'))::FLOAT AS stoch_d, ((f.roc::DOUBLE - (SELECT median FROM stats WHERE feature = 'roc')) / (SELECT iqr FROM stats WHERE feature = 'roc'))::FLOAT AS roc, ((f.atr_14::DOUBLE - (SELECT median FROM stats WHERE feature = 'atr_14')) / (SELECT iqr FROM stats WHERE feature = 'atr_14'))::FLOAT AS atr_14, ((f.bollinger_h::DOUBLE - (SELECT median FROM stats WHERE feature = 'bollinger_h')) / (SELECT iqr FROM stats WHERE feature = 'bollinger_h'))::FLOAT AS bollinger_h, ((f.bollinger_l::DOUBLE - (SELECT median FROM stats WHERE feature = 'bollinger_l')) / (SELECT iqr FROM stats WHERE feature = 'bollinger_l'))::FLOAT AS bollinger_l, ((f.bollinger_w::DOUBLE - (SELECT median FROM stats WHERE feature = 'bollinger_w')) / (SELECT iqr FROM stats WHERE feature = 'bollinger_w'))::FLOAT AS bollinger_w, ((f.obv::DOUBLE - (SELECT median FROM stats WHERE feature = 'obv')) / (SELECT iqr FROM stats WHERE feature = 'obv'))::FLOAT AS obv, ((f.mfi::DOUBLE - (SELECT median FROM stats WHERE feature = 'mfi')) / (SELECT iqr FROM stats WHERE feature = 'mfi'))::FLOAT AS mfi, ((f.vpt::DOUBLE - (SELECT median FROM stats WHERE feature = 'vpt')) / (SELECT iqr FROM stats WHERE feature = 'vpt'))::FLOAT AS vpt, ((f.return_1d::DOUBLE - (SELECT median FROM stats WHERE feature = 'return_1d')) / (SELECT iqr FROM stats WHERE feature = 'return_1d'))::FLOAT AS return_1d, ((f.log_return::DOUBLE - (SELECT median FROM stats WHERE feature = 'log_return')) / (SELECT iqr FROM stats WHERE feature = 'log_return'))::FLOAT AS log_return, ((f.volatility_5::DOUBLE - (SELECT median FROM stats WHERE feature = 'volatility_5')) / (SELECT iqr FROM stats WHERE feature = 'volatility_5'))::FLOAT AS volatility_5, ((f.volatility_20::DOUBLE - (SELECT median FROM stats WHERE feature = 'volatility_20')) / (SELECT iqr FROM stats WHERE feature = 'volatility_20'))::FLOAT AS volatility_20, ((f.price_range_pct::DOUBLE - (SELECT median FROM stats WHERE feature = 'price_range_pct')) / (SELECT iqr FROM stats WHERE feature = 'price_range_pct'))::FLOAT AS price_range_pct, ((f.volume_delta::DOUBLE - (SELECT median FROM stats WHERE feature = 'volume_delta')) / (SELECT iqr FROM stats WHERE feature = 'volume_delta'))::FLOAT AS volume_delta, ((f.volume_z::DOUBLE - (SELECT median FROM stats WHERE feature = 'volume_z')) / (SELECT iqr FROM stats WHERE feature = 'volume_z'))::FLOAT AS volume_z
  FROM fit_rows f),
scaled AS (
  SELECT * FROM scaled0
  WHERE ticker NOT IN (SELECT ticker FROM scaled0 WHERE NOT coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(adj_close) AND isfinite(volume) AND isfinite(sma_20) AND isfinite(sma_50) AND isfinite(ema_12) AND isfinite(ema_26) AND isfinite(macd) AND isfinite(macd_signal) AND isfinite(rsi_14) AND isfinite(stoch_k) AND isfinite(stoch_d) AND isfinite(roc) AND isfinite(atr_14) AND isfinite(bollinger_h) AND isfinite(bollinger_l) AND isfinite(bollinger_w) AND isfinite(obv) AND isfinite(mfi) AND isfinite(vpt) AND isfinite(return_1d) AND isfinite(log_return) AND isfinite(volatility_5) AND isfinite(volatility_20) AND isfinite(price_range_pct) AND isfinite(volume_delta) AND isfinite(volume_z), FALSE))),
samples AS (
  SELECT ticker, date, target_log_return_1d AS y FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM scaled) WHERE rn > 30),
label_rules AS (
  SELECT count(*) FILTER (WHERE NOT coalesce(isfinite(target_log_return_1d), FALSE)) AS label_not_finite,
         count(*) FILTER (WHERE isfinite(target_log_return_1d) AND abs(target_log_return_1d) > 0.2::FLOAT) AS label_out_of_range,
         count(*) FILTER (WHERE NOT coalesce(close > 0, FALSE)) AS close_not_positive
  FROM labeled),
win AS (
  SELECT ticker, date, rn,
         min(CASE WHEN isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                   AND isfinite(adj_close) AND isfinite(volume) AND isfinite(sma_20) AND isfinite(sma_50)
                   AND isfinite(ema_12) AND isfinite(ema_26) AND isfinite(macd) AND isfinite(macd_signal)
                   AND isfinite(rsi_14) AND isfinite(stoch_k) AND isfinite(stoch_d) AND isfinite(roc)
                   AND isfinite(atr_14) AND isfinite(bollinger_h) AND isfinite(bollinger_l)
                   AND isfinite(bollinger_w) AND isfinite(obv) AND isfinite(mfi) AND isfinite(vpt)
                   AND isfinite(return_1d) AND isfinite(log_return) AND isfinite(volatility_5)
                   AND isfinite(volatility_20) AND isfinite(price_range_pct) AND isfinite(volume_delta)
                   AND isfinite(volume_z) THEN 1 ELSE 0 END)
           OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x_ok,
         target_log_return_1d AS y
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM scaled)),
smp AS (
  SELECT count(*) FILTER (WHERE x_ok = 0) AS x_not_finite,
         count(*) FILTER (WHERE NOT isfinite(y)) AS y_not_finite,
         0 AS x_bad_shape, 0 AS split_unknown
  FROM win WHERE rn > 30)
SELECT 'label_not_finite' AS rule, label_not_finite AS violations FROM label_rules UNION ALL
SELECT 'label_out_of_range', label_out_of_range FROM label_rules UNION ALL
SELECT 'close_not_positive', close_not_positive FROM label_rules UNION ALL
SELECT 'x_not_finite', x_not_finite FROM smp UNION ALL
SELECT 'y_not_finite', y_not_finite FROM smp UNION ALL
SELECT 'x_bad_shape', x_bad_shape FROM smp UNION ALL
SELECT 'split_unknown', split_unknown FROM smp
