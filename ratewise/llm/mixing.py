"""Mixing sources to target weights by entropy balancing.

Every document gets a rate between 0 and 2, as close to 1 (in relative entropy) as its
source's token target allows. In the convex dual this leaves one multiplier per source, and
the rates are exponential tilts of the document sizes, ``2 / (1 + exp(-m * size))``. Newton
steps find the multipliers; each one is a Spark aggregation over the counts of distinct
sizes per source. Rates are then rounded into 0, 1 or 2 copies so that the rounding errors
of a source's documents cancel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.columns import documents, words
from ratewise.llm.tables import stored
from ratewise.operators.encoding import dense_ids

MAX_COPIES = 2
WEIGHTS = (3.0, 1.0, 2.0)  # of the sources in code-point order, over and over
TOTAL_SHARE = 1.5  # size of the mix, in sizes of the input
TOLERANCE = 1e-5  # of a source's target, for the Newton steps
STEPS_AT_ONCE = 4  # Newton steps between two looks at the error
BLOCK_ROWS = 20_000  # documents rounded together; a larger source is split by document hash


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE) -> DataFrame:
    """source, source_size, source_rows, target: what each source gives to the mix.

    Sources weigh ``weights`` in turn, by code point, null last. A target stops at
    MAX_COPIES times its source's size; the excess is shared out again by weight until no
    target is above its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("source_rows"))
    ranks = dense_ids(sources.filter("source is not null").select("source"), "source")
    ranked = sources.join(ranks, F.col("source") == F.col("key"), "left")
    n = ranks.count()
    place = F.coalesce("id", F.lit(n)) % len(weights)
    ranked = stored(ranked.select(
        "source", "source_size", "source_rows", F.array(*map(F.lit, weights))[place].alias("weight"),
        (F.lit(float(MAX_COPIES)) * F.col("source_size")).alias("limit")))
    total = total_share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    # Sources at their limit stay there: what they leave only raises the others' shares.
    share, at_limit = 0.0, -1
    while True:
        full = F.col("weight") * share >= F.col("limit") if at_limit >= 0 else F.lit(False)
        row = ranked.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("limit"))).alias("given"),
                         F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row["n"] == at_limit or not row["open"]:
            break
        at_limit, share = row["n"], (total - (row["given"] or 0.0)) / row["open"]
    return ranked.select("source", "source_size", "source_rows",
                         F.least("limit", F.col("weight") * share).alias("target"))


def _rate(size, multiplier):
    """The tilted rate of a document; the multiplier is per mean size of its source."""
    return F.lit(float(MAX_COPIES)) / (1 + F.exp(-multiplier * size / F.col("mean_size")))


def solve_multipliers(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's multiplier: infinite where the target takes every document in full.

    The taken size grows with the multiplier and bends towards the target's side of zero
    only, so Newton steps from zero approach the solution without passing it.
    """
    counts = stored(sizes.filter("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    full = F.col("target") >= F.col("source_size") * MAX_COPIES * (1 - TOLERANCE)
    state = targets.withColumns({
        "mean_size": F.greatest(F.col("source_size") / F.col("source_rows"), F.lit(1e-9)),
        "multiplier": F.when(full, F.lit(float("inf"))).otherwise(F.lit(0.0)), "miss": F.lit(1.0)})
    columns = state.columns
    while True:
        for _ in range(STEPS_AT_ONCE):
            rate = _rate(F.col("size"), F.col("multiplier"))
            mass = F.col("n") * F.col("size")
            sums = (counts.join(state.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
                    .groupBy("source").agg(
                        F.sum(mass * rate).alias("taken"),
                        F.sum(mass * F.col("size") / F.col("mean_size") * rate * (1 - rate / MAX_COPIES)).alias("slope")))
            joined = state.join(sums.withColumnRenamed("source", "_s"),
                                F.col("source").eqNullSafe(F.col("_s")), "left")
            gap = F.col("target") - F.col("taken")
            settled = F.col("taken").isNull() | F.isnan("taken") | (F.col("multiplier") == float("inf"))
            state = joined.withColumns({
                "miss": F.when(settled, 0.0).otherwise(F.abs(gap) / F.col("target")),
                "multiplier": F.when(settled | (F.col("slope") <= 0), F.col("multiplier"))
                .otherwise(F.col("multiplier") + gap / F.col("slope"))}).select(columns)
        state = stored(state)
        if (state.agg(F.max("miss")).first()[0] or 0.0) <= TOLERANCE:
            return state.drop("miss")


def _round_block(block: pd.DataFrame) -> pd.DataFrame:
    """Round rates into copies, largest documents first, passing each error on to the next."""
    block = block.sort_values(["size", "order"], ascending=[False, True], kind="stable")
    owed, copies = 0.0, []
    for size, rate in zip(block["size"], block["rate"]):
        owed += size * rate
        take = min(max(round(owed / size), 0), MAX_COPIES) if size else 1
        owed -= take * size
        copies.append(take)
    return block.drop(columns=["rate", "order", "source_rows", "block"]).assign(copies=copies)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """id, source, size, source_size, target and copies (0, 1 or 2) of every row.

    Sizes are word counts; null and empty texts have size 0 and one copy. Rows without a
    source form a source of their own. Repeated rows count and are rounded one by one.
    Reruns agree, whatever the partitioning. An empty table gives an empty result.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                    F.size(words(F.col(text_col))).cast("long").alias("size")))
    solved = solve_multipliers(sizes, source_targets(sizes)).withColumnRenamed("source", "_s")
    order = F.xxhash64(F.col("id").cast("string"), F.lit("mix"))
    rows = sizes.join(solved, F.col("source").eqNullSafe(F.col("_s"))).select(
        "id", "source", "size", "source_size", "target", "source_rows",
        F.when(F.col("multiplier") == float("inf"), F.lit(float(MAX_COPIES)))
        .otherwise(_rate(F.col("size"), F.col("multiplier"))).alias("rate"), order.alias("order"))
    rows = rows.withColumn("block", F.pmod("order", F.ceil(F.col("source_rows") / BLOCK_ROWS)))
    kind = sizes.schema["id"].dataType.simpleString()
    return rows.groupBy("source", "block").applyInPandas(
        _round_block, f"id {kind}, source string, size long, source_size long, target double, copies int"
    ).withColumnsRenamed({"id": id_col, "source": source_col})


def take_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The mix itself: every row as often as it is taken. Rows that share an id are taken alike."""
    copies = mix(docs, id_col, text_col, source_col).groupBy(F.col(id_col).alias("_id")).agg(
        F.min("copies").alias("_copies"))
    row = F.struct(*[docs[c] for c in docs.columns])
    return docs.join(copies, docs[id_col].eqNullSafe(copies["_id"])).select(
        F.explode(F.array_repeat(row, copies["_copies"])).alias("row")).select("row.*")


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, next to its source's target."""
    mixed = mix(documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
