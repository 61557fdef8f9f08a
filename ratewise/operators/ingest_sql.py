"""DuckDB SQL stating what the ingest queries return, over tables registered by name.

Used as test oracles: the same rules written independently in another
engine. ``review_lines`` is the raw feed table.
"""

# White space stripped from both ends of a line: space, tab, LF, CR, VT, FF.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_NONFINITE = r"""'("overall"\s*:\s*)[+-]?(NaN|Infinity)'"""
_DECIMAL = r"""'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"""

PARSED_LINES_SQL = f"""
WITH t AS (
  SELECT line_id, source_file, ingest_ts, value, trim(value, {_WS}) AS t FROM review_lines
), j AS (
  SELECT *, CASE
      WHEN json_valid(t) THEN t
      WHEN regexp_matches(t, {_NONFINITE})
           AND json_valid(regexp_replace(t, {_NONFINITE}, '\\1null', 'g'))
        THEN regexp_replace(t, {_NONFINITE}, '\\1null', 'g')
    END AS j
  FROM t
), f AS (
  SELECT *,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.reviewerID') = 'VARCHAR'
         AND length(json_extract_string(j, '$.reviewerID')) > 0
         THEN json_extract_string(j, '$.reviewerID') END AS uk,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.asin') = 'VARCHAR'
         AND length(json_extract_string(j, '$.asin')) > 0
         THEN json_extract_string(j, '$.asin') END AS ik,
    CASE WHEN json_type(j) <> 'OBJECT' THEN NULL
         WHEN json_type(j, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN TRY_CAST(json_extract(j, '$.overall') AS DOUBLE)
         WHEN json_type(j, '$.overall') = 'VARCHAR'
              AND regexp_full_match(trim(json_extract_string(j, '$.overall'), {_WS}), {_DECIMAL})
           THEN TRY_CAST(trim(json_extract_string(j, '$.overall'), {_WS}) AS DOUBLE)
    END AS r
  FROM j
)
SELECT line_id, source_file, ingest_ts, value, uk AS user_key, ik AS item_key,
  CASE WHEN isfinite(r) THEN r END AS rating,
  CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.unixReviewTime') AS BIGINT) END AS review_time,
  CASE WHEN j IS NULL THEN 'not_json'
       WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
       WHEN uk IS NULL OR ik IS NULL THEN 'bad_key'
       WHEN r IS NULL OR NOT isfinite(r) THEN 'bad_rating'
  END AS reason
FROM f
"""

PARSE_RATINGS_SQL = f"""
SELECT line_id, user_key, item_key, rating FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
"""

INVALID_REVIEW_LINES_SQL = f"""
SELECT line_id, source_file, value, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

# The latest arriving line per pair, ties to the larger line_id.
LATEST_PAIRS_SQL = f"""
SELECT user_key, item_key, rating, line_id, ingest_ts
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY user_key, item_key ORDER BY ingest_ts DESC, line_id DESC) = 1
"""

DEDUPE_RATINGS_SQL = f"SELECT user_key, item_key, rating, line_id FROM ({LATEST_PAIRS_SQL})"

REVIEW_INGEST_SQL = LATEST_PAIRS_SQL

# Per landed file: its lines, the valid ones, and those that hold a current rating.
FILES_IN_USE_SQL = f"""
SELECT p.source_file, count(*) AS lines, count(*) FILTER (WHERE p.reason IS NULL) AS valid,
  count(c.line_id) AS current
FROM ({PARSED_LINES_SQL}) p LEFT JOIN ({LATEST_PAIRS_SQL}) c USING (line_id) GROUP BY p.source_file
"""

# As of the midpoint of the feed's arrival period.
RATINGS_AS_OF_SQL = f"""
WITH span AS (SELECT min(ingest_ts) AS lo, max(ingest_ts) AS hi FROM review_lines),
cut AS (SELECT make_timestamp(CAST((epoch_us(lo) + (epoch_us(hi) - epoch_us(lo)) / 2) AS BIGINT)) AS as_of FROM span)
SELECT user_key, item_key, rating, line_id, ingest_ts
FROM ({PARSED_LINES_SQL}) p, cut WHERE reason IS NULL AND p.ingest_ts <= cut.as_of
QUALIFY row_number() OVER (PARTITION BY user_key, item_key ORDER BY ingest_ts DESC, line_id DESC) = 1
"""

INVALID_LINE_SUMMARY_SQL = f"""
WITH bad AS ({INVALID_REVIEW_LINES_SQL}),
files AS (SELECT source_file, count(*) AS file_lines FROM review_lines GROUP BY source_file)
SELECT b.source_file, b.reason, count(*) AS invalid, any_value(f.file_lines) AS file_lines
FROM bad b JOIN files f USING (source_file) GROUP BY b.source_file, b.reason
"""

# Earliest copy of each distinct valid line text, ties to the smaller line_id.
FIRST_COPIES_SQL = f"""
SELECT line_id, source_file, ingest_ts, value, rating, review_time
FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY value ORDER BY ingest_ts, line_id) = 1
"""

STREAM_DEDUPE_LINES_SQL = f"SELECT line_id, source_file, ingest_ts, value FROM ({FIRST_COPIES_SQL})"

STREAM_DAILY_RATINGS_SQL = f"""
SELECT CAST(to_timestamp(review_time) AS DATE) AS review_day, count(*) AS ratings,
  avg(rating) AS mean_rating
FROM ({FIRST_COPIES_SQL}) WHERE review_time IS NOT NULL GROUP BY ALL
"""

STREAM_ITEM_SUPPORT_SQL = f"""
SELECT item_key, count(*) AS ratings, count(*) >= 25 AS supported
FROM ({DEDUPE_RATINGS_SQL}) GROUP BY item_key
"""

STREAM_USER_BIAS_SQL = f"""
WITH r AS ({DEDUPE_RATINGS_SQL}), m AS (SELECT avg(rating) AS mu FROM r)
SELECT user_key, count(*) AS n, avg(rating) AS mean_rating,
  avg(rating) - any_value(m.mu) AS user_bias, any_value(m.mu) AS mu
FROM r, m GROUP BY user_key
"""

# Per item of the deduplicated ratings: first and last review time and UTC day.
REVIEW_TIME_RANGE_SQL = f"""
WITH r AS (
  SELECT item_key, review_time FROM ({PARSED_LINES_SQL}) WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY user_key, item_key ORDER BY ingest_ts DESC, line_id DESC) = 1
), g AS (
  SELECT item_key, count(*) AS ratings, count(review_time) AS dated,
         min(review_time) AS first_review_time, max(review_time) AS last_review_time
  FROM r GROUP BY item_key
)
SELECT *, CAST(date_diff('day', first_day, last_day) AS INTEGER) AS span_days
FROM (
  SELECT *, DATE '1970-01-01' + CAST(floor(first_review_time / 86400) AS INTEGER) AS first_day,
            DATE '1970-01-01' + CAST(floor(last_review_time / 86400) AS INTEGER) AS last_day
  FROM g
)
"""
