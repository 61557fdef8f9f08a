"""DuckDB SQL stating what the queries over stored run artifacts return.

Tables: ``scored_pairs`` (held-out predictions), ``tuning_trials`` (trial
logs) and ``factor_vectors`` (saved factors). Used as test oracles.
"""

from ratewise.operators.ingest_sql import DEDUPE_RATINGS_SQL
from ratewise.operators.prepare_sql import TRAIN_DEV_SQL


_USABLE = "prediction IS NOT NULL AND NOT isnan(prediction)"

RMSE_SQL = f"""
SELECT run_id, model, split, sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(*) AS n
FROM scored_pairs WHERE {_USABLE} GROUP BY run_id, model, split
"""

_TOP_SET = """
top AS (
  SELECT run_id, user_key, item_key FROM (
    SELECT run_id, user_key, item_key, row_number() OVER (
      PARTITION BY run_id, user_key ORDER BY rating DESC, item_key DESC) AS pos
    FROM (SELECT run_id, user_key, item_key, max(rating) AS rating FROM scored_pairs
          WHERE split = 'test' GROUP BY ALL)
  ) WHERE pos <= 5
)
"""

TOP_K_RMSE_SQL = f"""
WITH {_TOP_SET}
SELECT s.run_id, s.model, sqrt(avg((s.rating - s.prediction) ^ 2)) AS rmse, count(*) AS n
FROM scored_pairs s JOIN top t USING (run_id, user_key, item_key)
WHERE s.split = 'test' AND {_USABLE} GROUP BY s.run_id, s.model
"""

SCORE_REPORT_SQL = f"""
WITH {_TOP_SET},
base AS (
  SELECT run_id, model,
    sqrt(avg((rating - prediction) ^ 2) FILTER (WHERE split = 'dev' AND {_USABLE})) AS dev_rmse,
    sqrt(avg((rating - prediction) ^ 2) FILTER (WHERE split = 'test' AND {_USABLE})) AS test_rmse,
    count(*) FILTER (WHERE split = 'test' AND {_USABLE}) AS test_n
  FROM scored_pairs GROUP BY run_id, model
),
tk AS (
  SELECT s.run_id, s.model, sqrt(avg((s.rating - s.prediction) ^ 2)) AS top_k_rmse
  FROM scored_pairs s JOIN top t USING (run_id, user_key, item_key)
  WHERE s.split = 'test' AND {_USABLE} GROUP BY s.run_id, s.model
)
SELECT b.run_id, b.model, b.dev_rmse, b.test_rmse, tk.top_k_rmse, b.test_n,
  CAST(row_number() OVER (PARTITION BY b.run_id ORDER BY b.test_rmse ASC NULLS LAST, b.model) AS INTEGER) AS rank
FROM base b LEFT JOIN tk USING (run_id, model)
"""

TUNING_LOG_SQL = """
SELECT run_id, model, trial, rank, max_iter, reg_param, rmse, logged_at FROM tuning_trials
QUALIFY row_number() OVER (PARTITION BY run_id, model, trial ORDER BY logged_at DESC, trial_row DESC) = 1
"""


def _best(log: str) -> str:
    return f"""
SELECT run_id, model, trial, rank, max_iter, reg_param, rmse FROM ({log})
WHERE rmse IS NOT NULL AND NOT isnan(rmse)
QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY rmse, trial) = 1
"""


BEST_SETTING_SQL = _best(TUNING_LOG_SQL)

TUNING_SUMMARY_SQL = f"""
WITH log AS ({TUNING_LOG_SQL}), best AS ({BEST_SETTING_SQL}),
wins AS (SELECT model, rank, max_iter, reg_param, count(*) AS wins FROM best GROUP BY ALL)
SELECT model, rank, max_iter, reg_param, count(*) AS tried,
  count(*) FILTER (WHERE rmse IS NOT NULL AND NOT isnan(rmse)) AS usable,
  avg(rmse) FILTER (WHERE rmse IS NOT NULL AND NOT isnan(rmse)) AS mean_rmse,
  min(rmse) FILTER (WHERE rmse IS NOT NULL AND NOT isnan(rmse)) AS min_rmse,
  coalesce(any_value(w.wins), 0) AS wins
FROM log LEFT JOIN wins w USING (model, rank, max_iter, reg_param)
GROUP BY model, rank, max_iter, reg_param
"""

_EARLIEST_LOG = """
SELECT run_id, model, trial, rank, max_iter, reg_param, rmse, logged_at FROM tuning_trials
QUALIFY row_number() OVER (PARTITION BY run_id, model, trial ORDER BY logged_at, trial_row) = 1
"""

TUNING_RESTARTS_SQL = f"""
WITH per_trial AS (
  SELECT run_id, model, trial, count(*) AS rows_,
    count(*) FILTER (WHERE rmse IS NOT NULL AND NOT isnan(rmse)) AS usable,
    max(rmse) FILTER (WHERE rmse IS NOT NULL AND NOT isnan(rmse))
      - min(rmse) FILTER (WHERE rmse IS NOT NULL AND NOT isnan(rmse)) AS shift
  FROM tuning_trials GROUP BY ALL
), per_model AS (
  SELECT run_id, model, count(*) FILTER (WHERE rows_ >= 2) AS relogged,
    CAST(sum(rows_ - 1) AS BIGINT) AS extra_rows,
    coalesce(max(shift) FILTER (WHERE usable >= 2), 0.0) AS max_shift
  FROM per_trial GROUP BY ALL HAVING count(*) FILTER (WHERE rows_ >= 2) > 0
), first_best AS ({_best(_EARLIEST_LOG)}), last_best AS ({BEST_SETTING_SQL})
SELECT p.run_id, p.model, p.relogged, p.extra_rows, p.max_shift,
  coalesce(f.trial <> l.trial, false) AS changed_best
FROM per_model p LEFT JOIN first_best f USING (run_id, model) LEFT JOIN last_best l USING (run_id, model)
"""

_DOT = "list_sum(list_transform(list_zip({a}, {b}), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE)))"


def _dot(a: str, b: str) -> str:
    return _DOT.format(a=a, b=b)


PREDICT_FACTORS_SQL = f"""
WITH pairs AS (SELECT DISTINCT run_id, user_key, item_key FROM scored_pairs)
SELECT p.run_id, p.user_key, p.item_key, {_dot('u.features', 'i.features')} AS prediction
FROM pairs p
JOIN factor_vectors u ON u.side = 'user' AND u.run_id = p.run_id AND u.entity_key = p.user_key
JOIN factor_vectors i ON i.side = 'item' AND i.run_id = p.run_id AND i.entity_key = p.item_key
"""

FACTOR_RMSE_SQL = f"""
WITH truth AS (SELECT DISTINCT run_id, user_key, item_key, split, rating FROM scored_pairs),
pred AS ({PREDICT_FACTORS_SQL})
SELECT t.run_id, t.split,
  sqrt(avg((t.rating - p.prediction) ^ 2) FILTER (WHERE p.prediction IS NOT NULL)) AS rmse,
  count(*) FILTER (WHERE p.prediction IS NOT NULL) AS n,
  count(*) FILTER (WHERE p.prediction IS NULL) AS missing
FROM truth t LEFT JOIN pred p USING (run_id, user_key, item_key)
GROUP BY t.run_id, t.split HAVING count(*) FILTER (WHERE p.prediction IS NOT NULL) > 0
"""

TRANSPOSE_FACTORS_SQL = """
SELECT run_id, side, entity_key, CAST(d - 1 AS INTEGER) AS dim, CAST(features[d] AS DOUBLE) AS value
FROM (SELECT *, unnest(range(1, len(features) + 1)) AS d FROM factor_vectors)
"""

_VECS = f"""
vecs AS (
  SELECT run_id, side, entity_key AS key, features, sqrt({_dot('features', 'features')}) AS norm
  FROM factor_vectors
)
"""
_COS = (f"CASE WHEN l.norm > 0 AND r.norm > 0 THEN greatest(-1.0, least(1.0, "
        f"{_dot('l.features', 'r.features')} / (l.norm * r.norm))) END")

USER_SIMILARITY_SQL = f"""
WITH {_VECS}
SELECT l.run_id, l.key AS left_key, r.key AS right_key, {_COS} AS cosine
FROM vecs l JOIN vecs r ON l.run_id = r.run_id AND l.side = 'user' AND r.side = 'user' AND l.key < r.key
"""

ITEM_SIMILARITY_SQL = f"""
WITH {_VECS}
SELECT l.run_id, l.key AS left_key, r.key AS right_key, {_COS} AS cosine
FROM vecs l JOIN vecs r ON l.run_id = r.run_id AND l.side = 'item' AND r.side = 'item'
"""

FACTOR_SIMILARITY_SQL = f"""
SELECT 'user' AS side, * FROM ({USER_SIMILARITY_SQL})
UNION ALL
SELECT 'item' AS side, * FROM ({ITEM_SIMILARITY_SQL})
"""

SIMILAR_PAIRS_ABOVE_SQL = f"SELECT * FROM ({FACTOR_SIMILARITY_SQL}) WHERE cosine >= 0.3"


def _neighbours(side: str, key: str) -> str:
    return f"""
WITH {_VECS}, pairs AS (
  SELECT l.run_id, l.key AS left_key, r.key AS right_key, {_COS} AS cosine
  FROM vecs l JOIN vecs r ON l.run_id = r.run_id AND l.side = '{side}' AND r.side = '{side}'
    AND l.key <> r.key AND l.norm > 0 AND r.norm > 0
)
SELECT run_id, left_key AS {key}, right_key AS neighbour_key, cosine, CAST(position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, left_key ORDER BY cosine DESC, right_key) AS position
      FROM pairs) WHERE position <= 10
"""


SIMILAR_ITEMS_TOP_K_SQL = _neighbours("item", "item_key")
SIMILAR_USERS_TOP_K_SQL = _neighbours("user", "user_key")

RECOMMEND_FOR_USERS_SQL = f"""
WITH scores AS (
  SELECT u.run_id, u.entity_key AS user_key, i.entity_key AS item_key,
    {_dot('u.features', 'i.features')} AS score
  FROM factor_vectors u JOIN factor_vectors i
    ON u.run_id = i.run_id AND u.side = 'user' AND i.side = 'item'
)
SELECT run_id, user_key, item_key, score, CAST(position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, user_key ORDER BY score DESC, item_key) AS position
      FROM scores) WHERE position <= 10
"""

# Recommendations as above, leaving out every pair of the experiment's history set.
RECOMMEND_UNSEEN_SQL = f"""
WITH seen AS (SELECT DISTINCT user_key, item_key FROM ({TRAIN_DEV_SQL})),
scores AS (
  SELECT u.run_id, u.entity_key AS user_key, i.entity_key AS item_key,
    {_dot('u.features', 'i.features')} AS score
  FROM factor_vectors u JOIN factor_vectors i
    ON u.run_id = i.run_id AND u.side = 'user' AND i.side = 'item'
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_key = u.entity_key AND s.item_key = i.entity_key)
)
SELECT run_id, user_key, item_key, score, CAST(position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, user_key ORDER BY score DESC, item_key) AS position
      FROM scores) WHERE position <= 10
"""

WRITE_RUN_SQL = f"""
WITH log AS ({TUNING_LOG_SQL}), best AS ({BEST_SETTING_SQL}),
runs AS (SELECT run_id, count(*) AS n FROM log GROUP BY run_id),
wins AS (SELECT run_id, count(*) AS n FROM best GROUP BY run_id)
SELECT run_id, 'tuning_log' AS table_name, n AS rows FROM runs
UNION ALL
SELECT r.run_id, 'best_setting', coalesce(w.n, 0) FROM runs r LEFT JOIN wins w USING (run_id)
"""

RANKING_QUALITY_SQL = """
WITH latest AS (
  SELECT run_id, model, user_key, item_key, rating,
         CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction
  FROM scored_pairs
  WHERE split = 'test' AND isfinite(rating)
  QUALIFY row_number() OVER (PARTITION BY run_id, model, user_key, item_key ORDER BY score_id DESC) = 1
), placed AS (
  SELECT *,
         row_number() OVER (PARTITION BY run_id, model, user_key ORDER BY prediction DESC NULLS LAST, item_key DESC) AS p,
         row_number() OVER (PARTITION BY run_id, model, user_key ORDER BY rating DESC, item_key DESC) AS b
  FROM latest
), gains AS (
  SELECT run_id, model, user_key,
         sum(CASE WHEN p <= 5 THEN rating / log2(p + 1) ELSE 0 END) AS gain,
         sum(CASE WHEN b <= 5 THEN rating / log2(b + 1) ELSE 0 END) AS best
  FROM placed GROUP BY ALL
)
SELECT run_id, model, avg(gain / best) AS ndcg, count(*) AS users
FROM gains WHERE best > 0 GROUP BY ALL
"""

PREDICTOR_SIGNIFICANCE_SQL = """
WITH latest AS (
  SELECT run_id, user_key, item_key, model, rating, prediction FROM scored_pairs WHERE split = 'test'
  QUALIFY row_number() OVER (PARTITION BY run_id, user_key, item_key, model ORDER BY score_id DESC) = 1
), errors AS (
  SELECT *, (rating - prediction) ** 2 AS error FROM latest WHERE isfinite(rating) AND isfinite(prediction)
), diffs AS (
  SELECT a.run_id, a.model AS left_model, b.model AS right_model, a.user_key, a.error - b.error AS d,
         avg(a.error - b.error) OVER (PARTITION BY a.run_id, a.model, b.model) AS mean_diff
  FROM errors a JOIN errors b USING (run_id, user_key, item_key) WHERE a.model < b.model
), by_user AS (
  SELECT run_id, left_model, right_model, user_key, mean_diff, count(*) AS pairs, sum(d - mean_diff) AS s
  FROM diffs GROUP BY ALL
), compared AS (
  SELECT run_id, left_model, right_model, CAST(sum(pairs) AS BIGINT) AS n, count(*) AS users, mean_diff,
         CASE WHEN count(*) > 1 THEN sqrt(count(*) / (count(*) - 1) * sum(s * s)) / sum(pairs) END AS std_error
  FROM by_user GROUP BY run_id, left_model, right_model, mean_diff
)
SELECT *, CASE WHEN abs(mean_diff) > 1.96 * std_error
               THEN CASE WHEN mean_diff < 0 THEN left_model ELSE right_model END END AS better
FROM compared
"""

RECOMMENDATION_AUDIT_SQL = f"""
WITH lists AS ({RECOMMEND_FOR_USERS_SQL}), rated AS ({DEDUPE_RATINGS_SQL}),
catalogue AS (
  SELECT run_id, item_key,
         (SELECT count(DISTINCT user_key) FROM lists l WHERE l.run_id = i.run_id AND l.item_key = i.item_key) AS c,
         (SELECT count(*) FROM rated r WHERE r.item_key = i.item_key) AS popularity
  FROM (SELECT DISTINCT run_id, entity_key AS item_key FROM factor_vectors WHERE side = 'item') i
), gaps AS (
  SELECT a.run_id, sum(abs(a.c - b.c)) AS gap FROM catalogue a JOIN catalogue b USING (run_id) GROUP BY ALL
), users AS (SELECT run_id, count(DISTINCT user_key) AS users FROM lists GROUP BY ALL
), common AS (
  SELECT a.run_id, count(*) AS met FROM lists a JOIN lists b USING (run_id, item_key)
  WHERE a.user_key <> b.user_key GROUP BY ALL
)
SELECT run_id, users, count(*) AS items, count(*) FILTER (c > 0) AS recommended,
       gap / (2 * count(*) * sum(c)) AS gini,
       CASE WHEN users > 1 THEN coalesce(met, 0) / (users * (users - 1)) END AS shared,
       sum(c * popularity) / sum(c) AS list_popularity, avg(popularity) AS item_popularity
FROM catalogue JOIN users USING (run_id) JOIN gaps USING (run_id) LEFT JOIN common USING (run_id)
GROUP BY run_id, users, gap, met
"""
