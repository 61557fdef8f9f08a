"""Mean and bias baselines on the history set (train plus dev).

mu is the mean over ratings. A user's bias is the user's mean rating minus
mu, without shrinkage; an item's bias is the mean of rating − mu − user_bias
over the item's rows, fitted once after the user biases. mu reaches other
expressions as a scalar subquery, so each plan stays one declarative query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def user_totals(history: DataFrame) -> DataFrame:
    """Per user: ``total`` (sum of ratings) and ``n`` (rows)."""
    return history.groupBy("user_key").agg(
        F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n")
    )


def global_mean(history: DataFrame) -> DataFrame:
    """One row: ``mu``, the sum of all ratings over the row count."""
    return history.agg((F.sum("rating") / F.count(F.lit(1))).alias("mu"))


def mu_value(history: DataFrame) -> Column:
    """mu as a scalar-subquery column."""
    return global_mean(history).scalar()


def user_bias(history: DataFrame, mu: Column = None) -> DataFrame:
    """Per user: ``user_bias = (total − mu·n) / n``."""
    mu = mu if mu is not None else mu_value(history)
    return user_totals(history).select(
        "user_key", ((F.col("total") - mu * F.col("n")) / F.col("n")).alias("user_bias")
    )


def item_bias(history: DataFrame, mu: Column = None, users: DataFrame = None) -> DataFrame:
    """Per item: mean of ``rating − mu − user_bias`` over its rows."""
    mu = mu if mu is not None else mu_value(history)
    users = users if users is not None else user_bias(history, mu)
    joined = history.select("user_key", "item_key", "rating").join(users, "user_key")
    return joined.groupBy("item_key").agg(
        F.avg(F.col("rating") - mu - F.col("user_bias")).alias("item_bias")
    )


@dataclass
class Biases:
    """Fitted baseline: mu as a scalar column and both bias tables."""

    mu: Column
    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, history: DataFrame) -> "Biases":
        mu = mu_value(history)
        users = user_bias(history, mu)
        return cls(mu, users, item_bias(history, mu, users))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``user_bias`` and ``item_bias``; rows lacking either get none."""
        return df.join(self.users, "user_key").join(self.items, "item_key")

    def offset(self) -> Column:
        """mu + user_bias + item_bias of an attached row."""
        return self.mu + F.col("user_bias") + F.col("item_bias")


def residualize(history: DataFrame, biases: Biases = None) -> DataFrame:
    """Add ``residual = rating − mu − user_bias − item_bias``; ``rating`` is never overwritten."""
    biases = biases or Biases.fit(history)
    cols = [c for c in history.columns]
    return biases.attach(history).select(
        *cols, (F.col("rating") - biases.offset()).alias("residual")
    )


def predict_baseline(pairs: DataFrame, biases: Biases) -> DataFrame:
    """Two rows per pair: 'weak' predicts mu, 'strong' mu + both biases; never clipped."""
    scored = biases.attach(pairs)
    weak = scored.select(
        "user_key", "item_key", F.lit("weak").alias("model"), "rating",
        biases.mu.alias("prediction"),
    )
    strong = scored.select(
        "user_key", "item_key", F.lit("strong").alias("model"), "rating",
        biases.offset().alias("prediction"),
    )
    return weak.unionByName(strong)


def utility_matrix(history: DataFrame, by: str = "user") -> DataFrame:
    """Each user's (or item's) list of ``(other key, rating)`` entries, in no set order.

    The list of a popular entity is long; it is built by a partial (map-side)
    collect, then merged per entity.
    """
    key, other = ("user_key", "item_key") if by == "user" else ("item_key", "user_key")
    entry = F.struct(F.col(other).alias(other), F.col("rating").alias("rating"))
    return history.groupBy(key).agg(F.collect_list(entry).alias("ratings"))
