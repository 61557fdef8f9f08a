"""Secret scans that weigh every candidate by how many repositories and owners hold it.

Three plain patterns find assignments, access keys and long hexadecimal strings. The scan
adds credential-shaped strings that no pattern covers, and decides on them by ownership:
candidates are hashed and counted by distinct repositories and owners over the whole
corpus. A string that many owners hold is a published example; one that few owners hold
looks live, and its spans join the result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.columns import documents, whole_text
from ratewise.llm.tables import stored

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "owned")
MAX_OWNERS = 3  # a candidate that more owners hold is a published example
MIN_OWNED_CHARS = 24
MIN_OWNED_BITS = 3.2  # entropy per character; words and numbers stay below
ASSIGNMENT = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)")
LONG_RUN = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_OWNED_CHARS},}}")
_SPANS = "array<struct<start:int,rank:int,end:int,hash:string>>"


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, rank of the kind, end, hash of the secret) of every candidate, in code points."""
    found = []
    if ":" in text or "=" in text:
        for m in ASSIGNMENT.finditer(text):
            if len(m[1]) >= 8:
                found.append((m.start(), 0, m.end(), m[1]))
    for m in re.finditer(r"AKIA[A-Z0-9]+", text):
        if len(m[0]) >= 16:
            found.append((m.start(), 1, m.end(), m[0]))
    # The lookbehind only saves time: the leftmost match always starts its run of characters.
    found += [(m.start(), 2, m.end(), m[0]) for m in re.finditer(r"(?<![0-9a-f])[0-9a-f]{32,}", text)]
    taken = sorted((start, end) for start, _, end, _ in found)
    for m in LONG_RUN.finditer(text):
        if _credential_shaped(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken):
            found.append((m.start(), 3, m.end(), m[0]))
    return [(start, rank, end, hashlib.sha256(secret.encode()).hexdigest())
            for start, rank, end, secret in sorted(found)]


def _credential_shaped(s: str) -> bool:
    """Letters and digits mixed, with the entropy of random characters."""
    digits = sum(c in "0123456789" for c in s)
    if not 3 <= digits <= len(s) - 3:
        return False
    shares = [n / len(s) for n in Counter(s).values()]
    return -sum(p * math.log2(p) for p in shares) >= MIN_OWNED_BITS


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """All spans of every row: the id and spans (kind, start, end, repositories, owners, live).

    ``repositories`` and ``owners`` count who holds the same secret anywhere in the input;
    it is live-looking when at most MAX_OWNERS owners do. Null texts read as empty; a null
    repository or owner counts as one of its own. Repeated rows give repeated results.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(repository_col)).alias("repo"),
                       F.xxhash64(F.col(owner_col)).alias("owner"), whole_text(F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"start": a, "rank": k, "end": b, "hash": h} for a, k, b, h in find_candidates(t)]
                     for t in batch.pop("text")]
            yield batch.assign(spans=spans)

    # Written once: the texts are searched a single time, and row numbers stay as they are.
    found = stored(rows.mapInPandas(candidates, f"id {kind}, repo long, owner long, spans {_SPANS}")
                        .withColumn("row", F.monotonically_increasing_id()))
    each = found.select("row", "repo", "owner", F.inline("spans"))
    # One row per hash and holder first: a secret copied everywhere reaches its task as few rows.
    holders = (each.groupBy("hash", "owner", "repo").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
               .groupBy("hash").agg(F.sum("repositories").alias("repositories"),
                                    F.count(F.lit(1)).alias("owners")))
    judged = each.join(holders, "hash").withColumn("live", F.col("owners") <= MAX_OWNERS)
    names = F.array(*map(F.lit, KINDS))
    spans = judged.filter((F.col("rank") < 3) | F.col("live")).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(
            "start", "rank", "end", names[F.col("rank")].alias("kind"), "repositories", "owners", "live"
        ))).alias("spans"))
    return found.select("row", F.col("id").alias(id_col)).join(spans, "row", "left").select(
        id_col, F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def digest_spans(scanned: DataFrame) -> DataFrame:
    """Counts per kind and the spans written as kind:start:end, for comparing two scans."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(test):
        return F.size(F.filter("spans", test)).cast("long")

    def is_kind(rank):
        return lambda span: span["rank"] == rank

    return scanned.select(
        *[c for c in scanned.columns if c != "spans"],
        *[count(is_kind(k)).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(written(F.filter("spans", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_published"))


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document, and how many of them look live or published."""
    return digest_spans(scan(documents(spark, tables_dir)))
