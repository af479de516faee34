-- Per (run_id, step, split): share of scores whose y and y_hat are both up or both not up.
WITH s AS (
  SELECT run_id, step, split, sample_id, arg_max(y, pred_id) AS y, arg_max(y_hat, pred_id) AS y_hat
  FROM predictions GROUP BY run_id, step, split, sample_id)
SELECT run_id, step, split, count(*) AS rows,
  avg(CASE WHEN coalesce(NOT isnan(y) AND y > 0, FALSE) = coalesce(NOT isnan(y_hat) AND y_hat > 0, FALSE)
           THEN 1.0 ELSE 0.0 END) AS dir_acc
FROM s GROUP BY run_id, step, split
