-- Up / not-up label against up / not-up forecast counts per (run_id, step, split).
WITH s AS (
  SELECT run_id, step, split, sample_id,
         coalesce(NOT isnan(arg_max(y, pred_id)) AND arg_max(y, pred_id) > 0, FALSE) AS yu,
         coalesce(NOT isnan(arg_max(y_hat, pred_id)) AND arg_max(y_hat, pred_id) > 0, FALSE) AS pu
  FROM predictions GROUP BY run_id, step, split, sample_id)
SELECT run_id, step, split,
  count(*) FILTER (WHERE yu AND pu) AS up_up, count(*) FILTER (WHERE yu AND NOT pu) AS up_down,
  count(*) FILTER (WHERE NOT yu AND pu) AS down_up, count(*) FILTER (WHERE NOT yu AND NOT pu) AS down_down
FROM s GROUP BY run_id, step, split
