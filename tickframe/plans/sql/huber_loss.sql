-- Mean Huber loss (delta 1) per (run_id, step) over train batches whose losses are all finite.
WITH s AS (
  SELECT run_id, step, split, sample_id, arg_max(batch_id, pred_id) AS batch_id,
         arg_max(y_hat, pred_id)::DOUBLE - arg_max(y, pred_id)::DOUBLE AS e
  FROM predictions WHERE split = 'train' GROUP BY run_id, step, split, sample_id),
l AS (
  SELECT run_id, step, batch_id,
         CASE WHEN isnan(e) THEN 'nan'::DOUBLE WHEN abs(e) <= 1 THEN e * e / 2 ELSE abs(e) - 0.5 END AS loss
  FROM s),
b AS (
  SELECT run_id, step, batch_id, sum(loss) AS total, count(*) AS n,
         bool_or(NOT isfinite(loss)) AS bad
  FROM l GROUP BY run_id, step, batch_id)
SELECT run_id, step,
  sum(total) FILTER (WHERE NOT bad) / sum(n) FILTER (WHERE NOT bad) AS train_loss,
  count(*) FILTER (WHERE bad) AS bad_batches
FROM b GROUP BY run_id, step
