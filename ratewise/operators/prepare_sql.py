"""DuckDB SQL stating what the preparation and baseline queries return.

Built on the ingest statements: R is the deduplicated ratings table, P the
item-then-user filtered one, S the split one. Used as test oracles.
"""

from ratewise.operators.ingest_sql import DEDUPE_RATINGS_SQL, PARSED_LINES_SQL

R_SQL = f"SELECT user_key, item_key, rating FROM ({DEDUPE_RATINGS_SQL})"


def _hash32(seed: int) -> str:
    return (f"CAST(('0x' || substr(md5('{seed}|' || user_key || '|' || item_key), 1, 8)) "
            "AS UBIGINT)")


SAMPLE_RATINGS_SQL = f"""
SELECT user_key, item_key, rating FROM ({R_SQL}) WHERE {_hash32(55)} < 0.5 * 4294967296
"""

FILTER_ITEM_SUPPORT_SQL = f"""
WITH r AS ({R_SQL})
SELECT * FROM r WHERE item_key IN (SELECT item_key FROM r GROUP BY item_key HAVING count(*) >= 25)
"""


def _user_filter(min_count: int) -> str:
    return f"""
WITH i AS ({FILTER_ITEM_SUPPORT_SQL})
SELECT * FROM i WHERE user_key IN (SELECT user_key FROM i GROUP BY user_key HAVING count(*) >= {min_count})
"""


FILTER_USER_SUPPORT_SQL = _user_filter(10)
P_SQL = FILTER_USER_SUPPORT_SQL

SPLIT_RATINGS_SQL = f"""
SELECT user_key, item_key, rating,
  CASE WHEN {_hash32(590)} % 10 < 7 THEN 'train' WHEN {_hash32(590)} % 10 < 8 THEN 'dev' ELSE 'test' END AS split
FROM ({P_SQL})
"""
S_SQL = SPLIT_RATINGS_SQL

SPLIT_COUNTS_SQL = f"""
SELECT split, count(*) AS ratings, count(DISTINCT user_key) AS users, count(DISTINCT item_key) AS items
FROM ({S_SQL}) GROUP BY split
"""

TRAIN_DEV_SQL = f"SELECT * FROM ({S_SQL}) WHERE split IN ('train', 'dev')"

KEY_DICTIONARY_SQL = f"""
WITH p AS ({P_SQL})
SELECT 'user' AS entity, user_key AS key, CAST(row_number() OVER (ORDER BY user_key) - 1 AS INTEGER) AS id
FROM (SELECT DISTINCT user_key FROM p)
UNION ALL
SELECT 'item', item_key, CAST(row_number() OVER (ORDER BY item_key) - 1 AS INTEGER)
FROM (SELECT DISTINCT item_key FROM p)
"""

ENCODE_RATINGS_SQL = f"""
WITH d AS ({KEY_DICTIONARY_SQL})
SELECT u.id AS user_id, i.id AS item_id, s.user_key, s.item_key, s.rating, s.split
FROM ({S_SQL}) s
JOIN d u ON u.entity = 'user' AND u.key = s.user_key
JOIN d i ON i.entity = 'item' AND i.key = s.item_key
"""

DECODE_IDS_SQL = f"SELECT user_key, item_key, rating, split FROM ({S_SQL})"

_FLAGS = f"""
WITH s AS ({S_SQL}),
flags AS (
  SELECT s.*,
    CASE WHEN split = 'dev' THEN user_key IN (SELECT user_key FROM s WHERE split = 'train')
         ELSE user_key IN (SELECT user_key FROM s WHERE split IN ('train', 'dev')) END AS has_user,
    CASE WHEN split = 'dev' THEN item_key IN (SELECT item_key FROM s WHERE split = 'train')
         ELSE item_key IN (SELECT item_key FROM s WHERE split IN ('train', 'dev')) END AS has_item
  FROM s WHERE split IN ('dev', 'test')
)
"""

DROP_COLD_START_SQL = _FLAGS + "SELECT user_key, item_key, rating, split FROM flags WHERE has_user AND has_item"

COLD_START_COUNTS_SQL = _FLAGS + """
, names AS (SELECT * FROM (VALUES ('dev'), ('test')) v(split))
SELECT n.split,
  CAST(coalesce(count(f.split), 0) AS BIGINT) AS held_out,
  CAST(coalesce(count(*) FILTER (WHERE f.has_user AND f.has_item), 0) AS BIGINT) AS kept,
  CAST(coalesce(count(*) FILTER (WHERE NOT f.has_user), 0) AS BIGINT) AS no_user,
  CAST(coalesce(count(*) FILTER (WHERE NOT f.has_item), 0) AS BIGINT) AS no_item
FROM names n LEFT JOIN flags f USING (split) GROUP BY n.split
"""

SUPPORT_HISTOGRAM_SQL = f"""
WITH r AS ({R_SQL}),
u AS (SELECT count(*) AS n FROM r GROUP BY user_key),
i AS (SELECT count(*) AS n FROM r GROUP BY item_key)
SELECT 'user' AS side, n, count(*) AS keys, n * count(*) AS ratings FROM u GROUP BY n
UNION ALL
SELECT 'item', n, count(*), n * count(*) FROM i GROUP BY n
"""


def _dataset_counts(pruned: str) -> str:
    return f"""
SELECT (SELECT count(*) FROM review_lines) AS raw_lines, count(*) AS ratings,
  count(DISTINCT user_key) AS users, count(DISTINCT item_key) AS items
FROM ({pruned})
"""


DATASET_COUNTS_SQL = _dataset_counts(P_SQL)
REFERENCE_DATASET_COUNTS_SQL = _dataset_counts(FILTER_ITEM_SUPPORT_SQL)

# -- baselines over the history set (train + dev) ----------------------------

_BIASES = f"""
WITH h AS ({TRAIN_DEV_SQL}),
mu AS (SELECT sum(rating) / count(*) AS mu FROM h),
ub AS (SELECT user_key, (sum(rating) - (SELECT mu FROM mu) * count(*)) / count(*) AS user_bias
       FROM h GROUP BY user_key),
ib AS (SELECT item_key, avg(rating - (SELECT mu FROM mu) - ub.user_bias) AS item_bias
       FROM h JOIN ub USING (user_key) GROUP BY item_key)
"""

USER_TOTALS_SQL = f"""
SELECT user_key, sum(rating) AS total, count(*) AS n FROM ({TRAIN_DEV_SQL}) GROUP BY user_key
"""
GLOBAL_MEAN_SQL = _BIASES + "SELECT mu FROM mu"
USER_BIAS_SQL = _BIASES + "SELECT user_key, user_bias FROM ub"
ITEM_BIAS_SQL = _BIASES + "SELECT item_key, item_bias FROM ib"

USER_UTILITY_MATRIX_SQL = f"""
SELECT user_key, list({{'item_key': item_key, 'rating': rating}}) AS ratings
FROM ({TRAIN_DEV_SQL}) GROUP BY user_key
"""
ITEM_UTILITY_MATRIX_SQL = f"""
SELECT item_key, list({{'user_key': user_key, 'rating': rating}}) AS ratings
FROM ({TRAIN_DEV_SQL}) GROUP BY item_key
"""

RESIDUALIZE_SQL = _BIASES + """
SELECT h.user_key, h.item_key, h.rating, h.split,
  h.rating - (SELECT mu FROM mu) - ub.user_bias - ib.item_bias AS residual
FROM h JOIN ub USING (user_key) JOIN ib USING (item_key)
"""

_KEPT_TEST = f"SELECT * FROM ({DROP_COLD_START_SQL}) WHERE split = 'test'"

TOP_K_RATINGS_SQL = f"""
SELECT user_key, item_key, rating, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY rating DESC, item_key DESC) AS position
  FROM ({_KEPT_TEST})
) WHERE position <= 5
"""

PREDICT_BASELINE_SQL = _BIASES + f"""
, t AS ({_KEPT_TEST})
SELECT t.user_key, t.item_key, 'weak' AS model, t.rating, (SELECT mu FROM mu) AS prediction FROM t
UNION ALL
SELECT t.user_key, t.item_key, 'strong', t.rating, (SELECT mu FROM mu) + ub.user_bias + ib.item_bias
FROM t JOIN ub USING (user_key) JOIN ib USING (item_key)
"""

BASELINE_EXPERIMENT_SQL = f"""
WITH p AS ({PREDICT_BASELINE_SQL}), top AS ({TOP_K_RATINGS_SQL}),
scores AS (
  SELECT model, 'rmse' AS metric, sqrt(avg((rating - prediction) ^ 2)) AS value, count(*) AS n
  FROM p GROUP BY model
  UNION ALL
  SELECT model, 'top_k_rmse', sqrt(avg((rating - prediction) ^ 2)), count(*)
  FROM p WHERE (user_key, item_key) IN (SELECT (user_key, item_key) FROM top) GROUP BY model
),
grid AS (
  SELECT * FROM (VALUES ('weak'), ('strong')) m(model),
                (VALUES ('rmse'), ('top_k_rmse')) k(metric)
)
SELECT g.model, g.metric, s.value, coalesce(s.n, 0) AS n
FROM grid g LEFT JOIN scores s ON s.model = g.model AND s.metric = g.metric
"""

SPLIT_BY_TIME_SQL = f"""
WITH times AS (
  SELECT user_key, item_key, review_time FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY user_key, item_key ORDER BY ingest_ts DESC, line_id DESC) = 1
), placed AS (
  SELECT s.*, review_time,
         10 * (row_number() OVER (PARTITION BY user_key ORDER BY review_time NULLS FIRST, item_key) - 1)
           // count(*) OVER (PARTITION BY user_key) AS tenth
  FROM ({S_SQL}) s JOIN times USING (user_key, item_key)
)
SELECT user_key, item_key, rating, review_time,
  CASE WHEN tenth < 7 THEN 'train' WHEN tenth < 8 THEN 'dev' ELSE 'test' END AS time_split, split AS key_split
FROM placed
"""
