-- Per (run_id, step, split): scores and mean |y_hat - y|, a non-finite error counting as 0.
WITH s AS (
  SELECT run_id, step, split, sample_id, arg_max(y, pred_id) AS y, arg_max(y_hat, pred_id) AS y_hat
  FROM predictions GROUP BY run_id, step, split, sample_id)
SELECT run_id, step, split, count(*) AS rows,
  avg(CASE WHEN isfinite(y_hat::DOUBLE - y::DOUBLE) THEN abs(y_hat::DOUBLE - y::DOUBLE) ELSE 0 END) AS mae
FROM s GROUP BY run_id, step, split
