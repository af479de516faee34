-- Per run: the 3 steps with the lowest validation error (ties to the smaller step, NULL
-- last) and the latest step.
WITH s AS (
  SELECT run_id, step, split, sample_id,
         arg_max(y, pred_id)::DOUBLE AS y, arg_max(y_hat, pred_id)::DOUBLE AS y_hat
  FROM predictions WHERE split IN ('train', 'val') GROUP BY run_id, step, split, sample_id),
v AS (
  SELECT run_id, step,
    avg(CASE WHEN isfinite(y_hat - y) THEN abs(y_hat - y) ELSE 0 END) FILTER (WHERE split = 'val') AS val_mae
  FROM s GROUP BY run_id, step),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY val_mae ASC NULLS LAST, step) AS rk,
         max(step) OVER (PARTITION BY run_id) AS last_step
  FROM v)
SELECT run_id, step, val_mae, CASE WHEN rk <= 3 THEN rk END AS rank, step = last_step AS is_last
FROM r WHERE rk <= 3 OR step = last_step
