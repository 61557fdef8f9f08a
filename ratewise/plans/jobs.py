"""Runnable jobs over a folder of rating tables, one function per report or table.

Each job takes a SparkSession and the folder holding ``review_lines``,
``tuning_trials``, ``factor_vectors`` and ``scored_pairs`` and returns a
DataFrame. Jobs that write tables put them in a fresh folder under the
session's ``spark.checkpoint.dir`` (the cluster's shared folder).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import baselines as B
from ratewise.operators import counts, encoding, factors, ingest, metrics, prepare, similarity
from ratewise.operators import model_comparison, sketches, tuning
from ratewise.plans import experiment as X
from ratewise.plans import recommendations, upsert
from ratewise.session import materialize, scratch_path
from ratewise.sources import tables as T


# -- review lines to split ratings ------------------------------------------

def _lines(spark, tables_dir):
    return T.review_lines(spark, tables_dir)


def _deduped(spark, tables_dir):
    """R, checkpointed: the feed's text is parsed once, however many steps read R."""
    return materialize(ingest.dedupe_ratings(_lines(spark, tables_dir)))


def _pruned(spark, tables_dir, user_min=10):
    return prepare.support_filters(_deduped(spark, tables_dir), 25, user_min)


def _splits(spark, tables_dir):
    return materialize(prepare.split_ratings(_pruned(spark, tables_dir)))


def parse_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_ratings(_lines(spark, tables_dir))


def invalid_review_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.invalid_review_lines(_lines(spark, tables_dir))


def dedupe_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.dedupe_ratings(_lines(spark, tables_dir))


def ratings_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings table as it stood halfway through the feed's arrival period."""
    lines = _lines(spark, tables_dir)
    span = lines.agg(F.min("ingest_ts").alias("lo"), F.max("ingest_ts").alias("hi"))
    midpoint = span.select(
        F.timestamp_seconds(
            (F.unix_micros("lo") + (F.unix_micros("hi") - F.unix_micros("lo")) / 2) / 1e6
        )
    ).scalar()
    return ingest.ratings_as_of(lines, midpoint)


def review_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "review_ingest")
    return ingest.review_ingest(_lines(spark, tables_dir), f"{out}/ratings", f"{out}/quarantine")


def ratings_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landed files into a ratings table, in one pass over them."""
    table = upsert.RatingsTable(spark, scratch_path(spark, "ratings_upsert"))
    table.merge(_lines(spark, tables_dir), batch_id="landed")
    return table.read()


def ratings_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed files into a ratings table, fold it, and tell which files still supply ratings.

    Files land in two rounds, as a file that comes after a fold must count like any other.
    """
    table = upsert.RatingsTable(spark, scratch_path(spark, "ratings_compaction"))
    lines = _lines(spark, tables_dir)
    late = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 1
    for name, part in (("early", lines.filter(~late)), ("late", lines.filter(late))):
        table.merge(part, batch_id=name)
        table.fold()
    return table.files_in_use(lines)


def sample_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.sample_ratings(_deduped(spark, tables_dir))


def filter_item_support_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.filter_item_support(_deduped(spark, tables_dir), 25)


def filter_user_support_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pruned(spark, tables_dir)


def k_core_prune_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.k_core_prune(_deduped(spark, tables_dir), 25, 10)


def k_core_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, users and items left after each round of (25, 10) k-core pruning."""
    return prepare.k_core_counts(_deduped(spark, tables_dir), 25, 10)


def review_time_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last review day of every item in the deduplicated ratings."""
    rated = ingest.dedupe_ratings(_lines(spark, tables_dir), extra=("review_time",))
    return counts.review_time_range(rated)


def split_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _splits(spark, tables_dir)


def split_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.split_counts(_splits(spark, tables_dir))


def _timed_splits(spark, tables_dir):
    rated = materialize(ingest.dedupe_ratings(_lines(spark, tables_dir), extra=("review_time",)))
    return prepare.split_by_time(prepare.support_filters(rated, keep=("review_time",)))


def split_by_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's ratings split by review time, next to their split by key hash."""
    return _timed_splits(spark, tables_dir)


def train_dev_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.train_dev(_splits(spark, tables_dir))


def drop_cold_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.drop_cold_start(_splits(spark, tables_dir))


def cold_start_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.cold_start_counts(_splits(spark, tables_dir))


def support_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.support_histogram(_deduped(spark, tables_dir))


def approx_hot_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_hot_items(_deduped(spark, tables_dir), 0.001)


def dataset_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.dataset_counts(_lines(spark, tables_dir), _pruned(spark, tables_dir))


def reference_dataset_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts with the user filter removing nobody (user threshold 0)."""
    return counts.dataset_counts(_lines(spark, tables_dir), _pruned(spark, tables_dir, 0))


def approx_dataset_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    deduped = _deduped(spark, tables_dir)
    pruned = prepare.support_filters(deduped, 25, 10)
    return counts.approx_dataset_counts(_lines(spark, tables_dir), deduped, pruned)


def invalid_line_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return counts.invalid_line_summary(lines, ingest.invalid_review_lines(lines))


# -- key dictionary ----------------------------------------------------------

def key_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.key_dictionary(_pruned(spark, tables_dir))


def _encoded(spark, tables_dir):
    splits = _splits(spark, tables_dir)
    dictionary = materialize(encoding.key_dictionary(splits))
    return encoding.encode_ratings(splits, dictionary), dictionary


def encode_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _encoded(spark, tables_dir)[0]


def decode_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded, dictionary = _encoded(spark, tables_dir)
    return encoding.decode_ids(encoded.select("user_id", "item_id", "rating", "split"), dictionary)


# -- baselines ---------------------------------------------------------------

def _history(spark, tables_dir):
    return prepare.train_dev(_splits(spark, tables_dir))


def user_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.user_totals(_history(spark, tables_dir))


def global_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.global_mean(_history(spark, tables_dir))


def user_bias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.user_bias(_history(spark, tables_dir))


def item_bias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.item_bias(_history(spark, tables_dir))


def user_utility_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.utility_matrix(_history(spark, tables_dir), "user")


def item_utility_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.utility_matrix(_history(spark, tables_dir), "item")


def residualize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.residualize(_history(spark, tables_dir))


def _experiment(spark, tables_dir, config=X.Config()):
    return X.Experiment(prepare.split_ratings(_pruned(spark, tables_dir)), config)


def top_k_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _experiment(spark, tables_dir).top_k()


def predict_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    exp = _experiment(spark, tables_dir)
    return B.predict_baseline(exp.kept("test"), exp.biases)


def baseline_experiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _experiment(spark, tables_dir).baseline_scores()


# -- factorization -----------------------------------------------------------

def fit_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = _history(spark, tables_dir)
    return factors.fit_factors(history, rank=5, max_iter=20, reg_param=0.1, seed=590)


def grid_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    exp = _experiment(spark, tables_dir)
    return exp.log_frame(exp.grid_search())


def residual_grid_train_biases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual tuning with biases from training rows only: no dev labels leak in."""
    exp = _experiment(spark, tables_dir)
    train_biases = B.Biases.fit(exp.splits.filter(F.col("split") == "train"))
    return exp.log_frame(exp.grid_search(models=("residual",), biases=train_biases))


def grid_search_resume_job(spark: SparkSession, tables_dir: str, log_path: str = None) -> DataFrame:
    """A resumable tuning run. Pass the ``log_path`` of a stopped run to fit only what it lacks."""
    from ratewise.plans.resume import grid_search_resume
    exp = _experiment(spark, tables_dir)
    return grid_search_resume(exp, log_path or scratch_path(spark, "trial_log"))


def _refit(spark, tables_dir, models=("raw", "residual")):
    exp = _experiment(spark, tables_dir)
    log = exp.log_frame(exp.grid_search(models=models))
    return exp, exp.refit_best(log)


def refit_best_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _refit(spark, tables_dir)[1]


def als_test_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    exp, refitted = _refit(spark, tables_dir)
    return exp.als_scores(refitted)


def neighbour_experiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score predictions from similar users and from similar items, as the raw factors tell them."""
    exp, refitted = _refit(spark, tables_dir, models=("raw",))
    return exp.neighbour_scores(materialize(refitted.select("side", "entity_key", "features")))


def recommend_from_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's ten best unrated items under the better of the two tuned factor models."""
    return recommendations.recommend(_experiment(spark, tables_dir), scratch_path(spark, "recommendations"))


def temporal_leakage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much testing on random ratings instead of each user's latest flatters the predictors."""
    return X.temporal_leakage(materialize(_timed_splits(spark, tables_dir)))


def compare_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.compare_models(_lines(spark, tables_dir), out_root=scratch_path(spark, "compare_models"))


def review_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the winning raw model and write user-user and item-item cosine tables."""
    refitted = _refit(spark, tables_dir, models=("raw",))[1]
    raw = refitted.select(
        F.lit("refit").alias("run_id"), "side", "entity_key", "features")
    pairs = similarity.factor_similarity(raw).drop("run_id")
    return similarity.write_similarity(pairs, scratch_path(spark, "review_similarity"))


# -- scored pairs ------------------------------------------------------------

def rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.scored_rmse(T.scored_pairs(spark, tables_dir))


def ranking_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.ranking_quality(T.scored_pairs(spark, tables_dir), 5)


def top_k_rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_k_rmse(T.scored_pairs(spark, tables_dir), 5)


def score_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.score_report(T.scored_pairs(spark, tables_dir), 5)


def predictor_significance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_comparison.predictor_significance(T.scored_pairs(spark, tables_dir))


def blend_predictors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_comparison.blend_predictors(T.scored_pairs(spark, tables_dir))


# -- tuning trials -----------------------------------------------------------

def tuning_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning.tuning_log(T.tuning_trials(spark, tables_dir))


def best_setting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning.best_setting(tuning.tuning_log(T.tuning_trials(spark, tables_dir)))


def tuning_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = tuning.tuning_log(T.tuning_trials(spark, tables_dir))
    return tuning.tuning_summary(log, tuning.best_setting(log))


def tuning_restarts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning.tuning_restarts(T.tuning_trials(spark, tables_dir))


def write_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return tuning.write_run(T.tuning_trials(spark, tables_dir), scratch_path(spark, "runs"),
                            "tuning_trials", started)


# -- saved factors -----------------------------------------------------------

def predict_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factors.predict_factors(T.factor_vectors(spark, tables_dir),
                                   T.scored_pairs(spark, tables_dir))


def factor_rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factors.factor_rmse(T.factor_vectors(spark, tables_dir),
                               T.scored_pairs(spark, tables_dir))


def recommend_for_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factors.recommend_for_users(T.factor_vectors(spark, tables_dir), 10)


def recommend_unseen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten items per user and run under saved factors, leaving out the user's history set."""
    return factors.recommend_unseen(T.factor_vectors(spark, tables_dir),
                                    _history(spark, tables_dir), 10)


def recommend_without_refit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten items of every current rater under saved item vectors, newcomers included."""
    return recommendations.recommend_without_refit(_deduped(spark, tables_dir), T.factor_vectors(spark, tables_dir))


def recommendation_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage, variety and popularity of the lists that each run recommends."""
    saved = T.factor_vectors(spark, tables_dir)
    items = saved.filter(F.col("side") == "item").select("run_id", F.col("entity_key").alias("item_key"))
    lists = materialize(factors.recommend_for_users(saved, 10).select("run_id", "user_key", "item_key"))
    return recommendations.recommendation_audit(lists, items, ingest.dedupe_ratings(_lines(spark, tables_dir)))


def transpose_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return factors.transpose_factors(T.factor_vectors(spark, tables_dir))


def user_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.user_similarity(T.factor_vectors(spark, tables_dir))


def item_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.item_similarity(T.factor_vectors(spark, tables_dir))


def factor_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.factor_similarity_job(T.factor_vectors(spark, tables_dir),
                                            scratch_path(spark, "factor_similarity"))


def similar_items_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_items_top_k(T.factor_vectors(spark, tables_dir), 10)


def similar_users_top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_users_top_k(T.factor_vectors(spark, tables_dir), 10)


def similar_pairs_above_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_pairs_above(T.factor_vectors(spark, tables_dir), 0.3)


def approx_similar_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.approx_similar(T.factor_vectors(spark, tables_dir), "user", 0.8)


def approx_similar_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.approx_similar(T.factor_vectors(spark, tables_dir), "item", 0.8)
