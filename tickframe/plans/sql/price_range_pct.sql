-- (high - low) / (close + 1e-8).
SELECT ticker, date,
  CASE WHEN isfinite(high) AND isfinite(low) AND isfinite(close) AND close::DOUBLE + 1e-8 <> 0
       THEN (high::DOUBLE - low::DOUBLE) / (close::DOUBLE + 1e-8) END AS price_range_pct
FROM daily_bars
