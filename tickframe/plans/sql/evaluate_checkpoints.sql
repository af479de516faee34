-- Per (run_id, step) with train or val scores: train loss, validation error and direction
-- accuracy, and the count of non-finite validation forecasts.
WITH s AS (
  SELECT run_id, step, split, sample_id, arg_max(batch_id, pred_id) AS batch_id,
         arg_max(y, pred_id)::DOUBLE AS y, arg_max(y_hat, pred_id)::DOUBLE AS y_hat
  FROM predictions WHERE split IN ('train', 'val') GROUP BY run_id, step, split, sample_id),
l AS (
  SELECT run_id, step, batch_id,
         CASE WHEN isnan(y_hat - y) THEN 'nan'::DOUBLE WHEN abs(y_hat - y) <= 1 THEN (y_hat - y) * (y_hat - y) / 2
              ELSE abs(y_hat - y) - 0.5 END AS loss
  FROM s WHERE split = 'train'),
b AS (
  SELECT run_id, step, batch_id, sum(loss) AS total, count(*) AS n, bool_or(NOT isfinite(loss)) AS bad
  FROM l GROUP BY run_id, step, batch_id),
t AS (
  SELECT run_id, step, sum(total) FILTER (WHERE NOT bad) / sum(n) FILTER (WHERE NOT bad) AS train_loss
  FROM b GROUP BY run_id, step),
v AS (
  SELECT run_id, step,
    avg(CASE WHEN isfinite(y_hat - y) THEN abs(y_hat - y) ELSE 0 END) FILTER (WHERE split = 'val') AS val_mae,
    avg(CASE WHEN coalesce(NOT isnan(y) AND y > 0, FALSE) = coalesce(NOT isnan(y_hat) AND y_hat > 0, FALSE)
             THEN 1.0 ELSE 0.0 END) FILTER (WHERE split = 'val') AS val_dir_acc,
    count(*) FILTER (WHERE split = 'val' AND NOT coalesce(isfinite(y_hat), FALSE)) AS non_finite
  FROM s GROUP BY run_id, step)
SELECT v.run_id, v.step, t.train_loss, v.val_mae, v.val_dir_acc, v.non_finite
FROM v LEFT JOIN t USING (run_id, step)
