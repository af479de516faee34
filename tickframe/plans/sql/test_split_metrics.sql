-- Per run: test error and direction accuracy of its largest step with test scores.
WITH s AS (
  SELECT run_id, step, sample_id,
         arg_max(y, pred_id)::DOUBLE AS y, arg_max(y_hat, pred_id)::DOUBLE AS y_hat
  FROM predictions WHERE split = 'test' GROUP BY run_id, step, sample_id),
last AS (SELECT run_id, max(step) AS step FROM s GROUP BY run_id)
SELECT run_id, step, count(*) AS rows,
  avg(CASE WHEN isfinite(y_hat - y) THEN abs(y_hat - y) ELSE 0 END) AS test_mae,
  avg(CASE WHEN coalesce(NOT isnan(y) AND y > 0, FALSE) = coalesce(NOT isnan(y_hat) AND y_hat > 0, FALSE)
           THEN 1.0 ELSE 0.0 END) AS test_dir_acc,
  count(*) FILTER (WHERE NOT isfinite(y_hat)) AS non_finite
FROM s JOIN last USING (run_id, step) GROUP BY run_id, step
