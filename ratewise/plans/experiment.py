"""The rating experiment: prepare, tune ALS on dev, refit, and compare four predictors.

Steps, each a Spark job over DataFrames:

1. R = one rating per user and item; P = item filter then user filter;
   S = P split 7:1:2 by key hash (checkpointed: every later step reads it).
2. History = train + dev; mu and both biases are fitted on it.
3. Dev rows are cold-start filtered against train, test rows against train
   and dev.
4. ``grid_search`` fits ALS on train for every setting, raw ratings and bias
   residuals, and scores the filtered dev rows on the original scale.
5. ``refit_best`` refits each model's winner on the history set.
6. Weak (mu), strong (mu + biases), raw ALS and residual ALS are scored on
   the same kept test rows by RMSE and top-k RMSE.

Only one RMSE per trial reaches the driver, to pick winners.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ratewise.functions.vectors import dot
from ratewise.operators import baselines as B
from ratewise.operators import ingest, prepare
from ratewise.operators.counts import dataset_counts
from ratewise.operators.encoding import decode_ids, encode_ratings, key_dictionary
from ratewise.operators.factors import als_blocks, decode_factors, fit_encoded, score_pairs
from ratewise.operators.metrics import metric_rows, top_k_ratings
from ratewise.operators.neighbours import predict_from_neighbours
from ratewise.operators.tuning import best_setting
from ratewise.session import materialize

LOG_SCHEMA = "model string, trial int, rank int, max_iter int, reg_param double, rmse double"


@dataclass(frozen=True)
class Grid:
    """ALS settings; trials are numbered in ascending (rank, max_iter, reg_param) order."""

    ranks: tuple = (5, 15, 25)
    max_iters: tuple = (20,)
    reg_params: tuple = (0.1, 1.0, 10.0)

    def settings(self):
        combos = itertools.product(sorted(self.ranks), sorted(self.max_iters), sorted(self.reg_params))
        return [(t, r, m, l) for t, (r, m, l) in enumerate(combos)]


@dataclass(frozen=True)
class Config:
    item_min: int = 25
    user_min: int = 10
    weights: tuple = (7, 1, 2)
    split_seed: int = 590
    sample_fraction: float = None
    sample_seed: int = 55
    k: int = 5
    grid: Grid = field(default_factory=Grid)
    als_seed: int = 590
    als_blocks: int = None  # blocks of users and of items in every fit; None: by the number of ratings
    trials_at_once: int = 3


def prepare_splits(lines: DataFrame, config: Config = Config()) -> DataFrame:
    """S from raw review lines: dedupe, optional sample, support filters, split."""
    ratings = materialize(ingest.dedupe_ratings(lines))
    if config.sample_fraction is not None:
        ratings = prepare.sample_ratings(ratings, config.sample_fraction, config.sample_seed)
    pruned = prepare.support_filters(ratings, config.item_min, config.user_min)
    return prepare.split_ratings(pruned, config.weights, config.split_seed)


class Experiment:
    """Shared, checkpointed inputs of one experiment over the split ratings S."""

    def __init__(self, splits: DataFrame, config: Config = Config()):
        self.config = config
        self.splits = materialize(splits.select(*prepare.SPLIT_COLUMNS))
        self.history = prepare.train_dev(self.splits)
        self.biases = B.Biases.fit(self.history)
        self._encoded = None
        self._dictionary = None

    @cached_property
    def als_blocks(self) -> int:
        return self.config.als_blocks or als_blocks(self.splits.count())

    @property
    def dictionary(self) -> DataFrame:
        if self._dictionary is None:
            self._dictionary = materialize(key_dictionary(self.splits))
        return self._dictionary

    @property
    def encoded(self) -> DataFrame:
        """S with dense ids, checkpointed once and reused by every fit."""
        if self._encoded is None:
            self._encoded = materialize(encode_ratings(self.splits, self.dictionary))
        return self._encoded

    def kept(self, split: str) -> DataFrame:
        return prepare.drop_cold_start(self.splits).filter(F.col("split") == split)

    def top_k(self) -> DataFrame:
        return top_k_ratings(self.kept("test"), self.config.k)

    def _ids(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            self.encoded.select("user_key", "item_key", "user_id", "item_id"),
            ["user_key", "item_key"],
        )

    # -- fitting and scoring -------------------------------------------------

    def fit(self, rows: DataFrame, rating_col: str, rank: int, max_iter: int, reg_param: float):
        return fit_encoded(
            rows, rating_col, rank, max_iter, reg_param, self.config.als_seed, self.als_blocks
        )

    @staticmethod
    def predict_ids(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
        """Add ``prediction = p_u · q_i`` to id-keyed rows lacking neither vector."""
        u = user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_p"))
        i = item_factors.select(F.col("id").alias("item_id"), F.col("features").alias("_q"))
        return rows.join(u, "user_id").join(i, "item_id").withColumn(
            "prediction", dot(F.col("_p"), F.col("_q"))
        ).drop("_p", "_q")

    def run_trial(self, model: str, train: DataFrame, dev: DataFrame,
                  rank: int, max_iter: int, reg_param: float) -> float:
        """Fit one setting on ``train`` and return its RMSE on ``dev`` (original scale)."""
        rating_col = "rating" if model == "raw" else "residual"
        uf, itf = self.fit(train, rating_col, rank, max_iter, reg_param)
        scored = self.predict_ids(dev, uf, itf)
        if model == "residual":
            scored = scored.withColumn("prediction", F.col("prediction") + F.col("offset"))
        row = scored.agg(
            F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse")
        ).first()
        return row["rmse"]

    def tuning_inputs(self, model: str, biases: B.Biases):
        """(train rows, dev rows) with ids; residual models get residuals and offsets."""
        train = self.encoded.filter(F.col("split") == "train")
        dev = self._ids(self.kept("dev"))
        if model == "residual":
            train = materialize(biases.attach(train).withColumn(
                "residual", F.col("rating") - biases.offset()))
            dev = biases.attach(dev).withColumn("offset", biases.offset())
        return train, materialize(dev)

    def grid_search(self, models=("raw", "residual"), biases: B.Biases = None,
                    done: dict = None, on_trial=None) -> list:
        """Log rows ``(model, trial, rank, max_iter, reg_param, rmse)`` for every setting.

        ``done`` maps ``(model, trial)`` to an already logged rmse, which is kept
        and not refitted; ``on_trial`` is called with each newly finished row, in order.
        A few trials run side by side, as one fit's many short stages leave a cluster idle.
        """
        biases = biases or self.biases
        done = done or {}
        rows = []
        for model in models:
            settings = self.config.grid.settings()
            pending = [s for s in settings if (model, s[0]) not in done]
            inputs = self.tuning_inputs(model, biases) if pending else ()

            def fitted(setting: tuple) -> float:
                return self.run_trial(model, *inputs, *setting[1:])

            with ThreadPoolExecutor(self.config.trials_at_once) as pool:
                found = pool.map(inheritable_thread_target(self.splits.sparkSession)(fitted), pending)
                for trial, rank, max_iter, reg_param in settings:
                    new = (model, trial) not in done
                    row = Row(model=model, trial=trial, rank=rank, max_iter=max_iter, reg_param=float(reg_param),
                              rmse=next(found) if new else done[(model, trial)])
                    if new and on_trial is not None:
                        on_trial(row)
                    rows.append(row)
        return rows

    def log_frame(self, rows: list) -> DataFrame:
        return self.splits.sparkSession.createDataFrame(rows, LOG_SCHEMA)

    # -- refit and test ------------------------------------------------------

    @staticmethod
    def winners(log: DataFrame) -> dict:
        """Each model's winning setting; fails when a model has no usable trial."""
        models = [r["model"] for r in log.select("model").distinct().collect()]
        best = {r["model"]: r for r in best_setting(log, keys=("model",)).collect()}
        missing = [m for m in models if m not in best]
        if missing:
            raise RuntimeError(f"no usable trial for model(s): {', '.join(sorted(missing))}")
        return best

    def refit(self, model: str, setting) -> DataFrame:
        """Refit one model's setting on the history set; factors keyed by entity."""
        history = self.encoded.filter(F.col("split").isin("train", "dev"))
        rating_col = "rating"
        if model == "residual":
            history = self.biases.attach(history).withColumn(
                "residual", F.col("rating") - self.biases.offset())
            rating_col = "residual"
        uf, itf = self.fit(history, rating_col, setting["rank"], setting["max_iter"],
                           setting["reg_param"])
        users = self.dictionary.filter(F.col("entity") == "user").select("key", "id")
        items = self.dictionary.filter(F.col("entity") == "item").select("key", "id")
        return decode_factors(uf, itf, users, items)

    def refit_best(self, log: DataFrame) -> DataFrame:
        parts = []
        for model, setting in sorted(self.winners(log).items()):
            factors = materialize(self.refit(model, setting))
            parts.append(factors.select(
                F.lit(model).alias("model"), F.lit(setting["rank"]).alias("rank"),
                F.lit(setting["max_iter"]).alias("max_iter"),
                F.lit(float(setting["reg_param"])).alias("reg_param"),
                "side", "entity_key", "features",
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def als_scores(self, refitted: DataFrame) -> DataFrame:
        """Rows ``model, metric, value, n`` for 'raw_als' and 'residual_als' on kept test rows."""
        test = self.kept("test")
        parts = []
        for model, name in (("raw", "raw_als"), ("residual", "residual_als")):
            factors = refitted.filter(F.col("model") == model).select("side", "entity_key", "features")
            scored = score_pairs(test, factors)
            if model == "residual":
                scored = self.biases.attach(scored).withColumn(
                    "prediction", F.col("prediction") + self.biases.offset())
            parts.append(scored.select("user_key", "item_key", "rating", "prediction",
                                       F.lit(name).alias("model")))
        scored = parts[0].unionByName(parts[1])
        return metric_rows(scored, self.top_k(), models=("raw_als", "residual_als"))

    def baseline_scores(self) -> DataFrame:
        """Rows ``model, metric, value, n`` for 'weak' and 'strong' on kept test rows."""
        preds = B.predict_baseline(self.kept("test"), self.biases)
        return metric_rows(preds, self.top_k(), models=("weak", "strong"))

    def neighbour_scores(self, factors: DataFrame) -> DataFrame:
        """Rows ``model, metric, value, n`` for 'user_neighbours' and 'item_neighbours' on kept test rows.

        The strong baseline plus the neighbours' mean residual; ``factors`` tell how alike two
        users or two items are.
        """
        history = materialize(B.residualize(self.history, self.biases))
        test = self.biases.attach(self.kept("test")).withColumn("offset", self.biases.offset())
        parts = [
            predict_from_neighbours(test, history, factors, by).select(
                "user_key", "item_key", "rating", (F.col("offset") + F.col("correction")).alias("prediction"),
                F.lit(f"{by}_neighbours").alias("model"))
            for by in ("user", "item")]
        return metric_rows(parts[0].unionByName(parts[1]), self.top_k(), models=("user_neighbours", "item_neighbours"))


def report_rows(mu: DataFrame, baselines: DataFrame, als: DataFrame, log: DataFrame,
                winners: dict, counts: DataFrame) -> DataFrame:
    """The 19-row report ``model, metric, value``."""
    spark = mu.sparkSession
    parts = [mu.select(F.lit("all").alias("model"), F.lit("global_mean").alias("metric"),
                       F.col("mu").alias("value"))]
    parts.append(baselines.select("model", "metric", "value"))
    setting_rows = []
    for model, name in (("raw", "raw_als"), ("residual", "residual_als")):
        w = winners[model]
        setting_rows += [(name, "best_rank", float(w["rank"])),
                         (name, "best_max_iter", float(w["max_iter"])),
                         (name, "best_reg_param", float(w["reg_param"]))]
    parts.append(spark.createDataFrame(setting_rows, "model string, metric string, value double"))
    parts.append(als.select("model", "metric", "value"))
    parts.append(counts.select(
        F.lit("all").alias("model"),
        F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in ("raw_lines", "ratings", "users", "items")]),
            F.array(*[F.col(c).cast("double") for c in ("raw_lines", "ratings", "users", "items")]),
        )).alias("metric", "value"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_models(lines: DataFrame, config: Config = Config(), out_root: str = None) -> DataFrame:
    """The whole experiment from raw review lines; returns the 19-row report.

    With ``out_root`` the report and both tuning logs are written there.
    """
    exp = Experiment(prepare_splits(lines, config), config)
    log = exp.log_frame(exp.grid_search())
    winners = exp.winners(log)
    refitted = exp.refit_best(log)
    counts = dataset_counts(lines, exp.splits)
    report = report_rows(B.global_mean(exp.history), exp.baseline_scores(),
                         exp.als_scores(refitted), log, winners, counts)
    if out_root is not None:
        report.write.mode("overwrite").parquet(f"{out_root}/report")
        for model in ("raw", "residual"):
            log.filter(F.col("model") == model).write.mode("overwrite").parquet(
                f"{out_root}/tuning_log_{model}")
        return exp.splits.sparkSession.read.parquet(f"{out_root}/report")
    return report


def temporal_leakage(timed: DataFrame, config: Config = Config()) -> DataFrame:
    """The same experiment under the split by key hash and the split by time, side by side.

    ``timed`` has the rating columns, ``key_split`` and ``time_split``. One row per model and
    metric: value and test rows under either split, and ``leakage``, by how much the error grows
    on each user's latest ratings. Both experiments run at the same time, so that either one's fits
    use the cores that the other's short or uneven stages leave idle.
    """
    def scored(name: str) -> DataFrame:
        exp = Experiment(timed.withColumn("split", F.col(f"{name}_split")), config)
        scores = exp.baseline_scores().unionByName(exp.als_scores(exp.refit_best(exp.log_frame(exp.grid_search()))))
        return scores.select("model", "metric", F.col("value").alias(f"{name}_value"), F.col("n").alias(f"{name}_n"))

    with ThreadPoolExecutor(2) as pool:
        sides = list(pool.map(inheritable_thread_target(timed.sparkSession)(scored), ("key", "time")))
    return sides[0].join(sides[1], ["model", "metric"]).withColumn("leakage", F.col("time_value") - F.col("key_value"))


def decoded_splits(exp: Experiment) -> DataFrame:
    """S rebuilt from its ids, as a round trip of the key dictionary."""
    return decode_ids(exp.encoded.select("user_id", "item_id", "rating", "split"), exp.dictionary)
