"""Heavy-hitter items in one pass, with bounded count error.

Each task counts the items of its own rows with pandas and reports only the
items holding at least ``eps`` of its rows. An item's
estimate is the sum of its reports, so it undercounts by at most ``eps·N``
overall; each task sends at most ``1/eps`` rows to the shuffle however many
distinct items it saw. With ``eps = share/200``:

* every item with ``c >= share·N`` has ``est >= (share − eps)·N`` and is returned;
* every returned item has ``c >= est > share·N/2``;
* ``c − est <= eps·N <= 1% of c`` for any returned item.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REPORT_SCHEMA = "item_key string, part_count bigint"


def _local_heavy(eps: float):
    def run(batches):
        counts = None
        rows = 0
        for batch in batches:
            rows += len(batch)
            vc = batch["item_key"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if rows:
            heavy = counts[counts >= eps * rows]
            yield pd.DataFrame({"item_key": heavy.index.astype(object), "part_count": heavy.values.astype("int64")})

    return run


def approx_hot_items(ratings: DataFrame, share: float = 0.001) -> DataFrame:
    """Items holding at least ``share`` of all rows, with estimated counts (``est_ratings``)."""
    eps = share / 200.0
    reports = ratings.select("item_key").mapInPandas(_local_heavy(eps), _REPORT_SCHEMA)
    total = ratings.agg(F.count(F.lit(1))).scalar()
    est = reports.groupBy("item_key").agg(F.sum("part_count").alias("est_ratings"))
    return est.filter(F.col("est_ratings") >= (share - eps) * total).select(
        "item_key", F.col("est_ratings").cast("bigint")
    )
