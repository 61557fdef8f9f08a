"""Groups of near-duplicate texts: an exact Jaccard join over word n-grams.

The overlap of all pairs of documents is the product of the document by n-gram incidence
matrix with its transpose. It is computed in blocks, and only where a link is possible:

* Equal sets of n-grams become one document first, however many copies there are.
* Two linked sets share one of their rarest n-grams. What follows it, and how many n-grams of
  each range of hashes both have, bounds their overlap; pairs below what their sizes ask for go.
* A long text fills every range alike, so the pairs left are counted again over as many ranges
  as their sets need.
* What is left falls into small groups. Each is cut into tiles of at most two blocks, by set
  size, and a tile's overlaps are the product of its two incidence blocks. A block is bounded
  by its n-grams too, and overlaps add up over ranges of hashes, so long texts need no more
  memory than short ones.

Every tile returns a spanning tree of its links, not all pairs, so that large groups of
near copies stay small; the trees make the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.columns import documents, text_bytes
from ratewise.llm.components import components
from ratewise.llm.repeated_passages import WindowHasher
from ratewise.llm.tables import discard, in_slices, only_slots, stored

NGRAM_WORDS = 3
PERCENT = 90  # least Jaccard similarity of a link; both are the defaults of the join
#: N-grams known as frequent. They only order the n-grams, so the bound costs time, not links.
FREQUENT_NGRAMS = 1 << 19
COUNTED_TOGETHER = 1_000_000  # n-grams that a task counts before it passes on the repeated ones
BLOCK_DOCUMENTS = 800
BLOCK_NGRAMS = 2_000_000  # 16 MB
NGRAMS_AT_ONCE = 500_000
COLUMNS_AT_ONCE = 2_048
SLOT_BITS = 24
PAIRED_HOLDERS = 50  # sets that share a rare n-gram and are compared in pairs before they form a group
BINS = 64  # ranges of n-gram hashes; two sets share at most the smaller count of each


def ngram_set(hasher: WindowHasher, text: bytes, length: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram."""
    words = text.lower().split()
    return np.unique(hasher.runs(hasher.sums(words), min(length, len(words)))) if words else np.empty(0, np.uint64)


def _frequent_ngrams(rows: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent n-grams and roughly how many texts hold them."""
    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, sets, size = WindowHasher(), [], 0

        def counted() -> pd.DataFrame:
            ngrams, n = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
            return pd.DataFrame({"ngram": ngrams[n > 1].view(np.int64), "n": n[n > 1]})

        for batch in batches:
            for text in batch["text"]:
                sets.append(ngram_set(hasher, text, length))
                size += len(sets[-1])
                if size > COUNTED_TOGETHER:
                    yield counted()
                    sets, size = [], 0
        yield counted()

    top = rows.select("text").mapInPandas(repeated, "ngram long, n long").groupBy("ngram").agg(
        F.sum("n").alias("n")).filter("n >= 8").orderBy(F.desc("n"), "ngram").limit(FREQUENT_NGRAMS).toArrow()
    ngrams, n = top["ngram"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(ngrams)
    return ngrams[order], n[order]


def _summaries(rows: DataFrame, kind: str, length: int, percent: int) -> DataFrame:
    """Per text: its hash, set size, a 128-bit signature of the set, its rarest n-grams and its counts per bin."""
    frequent, counts = _frequent_ngrams(rows, length)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHasher()
        for batch in in_slices(batches):
            out = []
            for text in batch["text"]:
                ngrams = ngram_set(hasher, text, length)
                n = len(ngrams)
                known = np.zeros(n, dtype=np.int64)
                if len(frequent) and n:
                    at = np.minimum(np.searchsorted(frequent, ngrams), len(frequent) - 1)
                    known = np.where(frequent[at] == ngrams, counts[at], 0)
                # Linked sets share at least this many n-grams, so one is among the others.
                needed = -(-percent * n // 100)
                rare = ngrams[np.lexsort((ngrams, known))[:n - needed + 1]]
                mixed = ngrams * np.uint64(0x9FB21C651E98DF25)
                mixed ^= mixed >> np.uint64(29)
                out.append((n, int(ngrams.sum().view(np.int64)), int((mixed * mixed).sum().view(np.int64)),
                            rare.view(np.int64), np.bincount(ngrams >> np.uint64(64 - BINS.bit_length() + 1), minlength=BINS)))
            yield pd.DataFrame(out, columns=["n", "s1", "s2", "rare", "bins"]).assign(
                id=batch["id"].to_numpy(), hash=batch["hash"].to_numpy())

    return stored(rows.mapInPandas(summarise, f"id {kind}, hash long, n long, s1 long, s2 long, rare array<long>, bins array<int>"), "ngram-sets")


def _size_class(percent: int) -> Column:
    """Linked sets are in one class of sizes or in two neighbouring ones."""
    return F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9)


def _possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ids whose connected groups hold every link: sharers of a rare n-gram, alike in size.

    ``needed`` is 100 + percent times the least overlap of a link, and null for sets tied without a comparison.

    Where few sets share one, each pair must still be able to reach the overlap that the sizes
    ask for, by what follows the n-gram and by the counts per bin of hashes. Where many do,
    each is only tied to the first of them, so that links stay as few as the sets.
    """
    rare = sets.select(F.posexplode("rare").alias("at", "ngram"), "id", "n").select(
        "ngram", "id", "n", (F.col("n") - F.col("at")).alias("room"))
    shared = rare.groupBy("ngram").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    slot, own = F.pmod("ngram", F.lit(1 << SLOT_BITS)), _size_class(percent)
    placed = stored(only_slots(rare, slot, shared, slot).withColumn("class", F.explode(F.array(own, own + 1))), "shared-ngrams")
    sizes = placed.groupBy("ngram", "class").agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("first"))
    holders = stored(placed.join(sizes.filter("holders > 1"), ["ngram", "class"]), "holders")
    discard(placed)
    crowds = holders.filter((F.col("holders") > PAIRED_HOLDERS) & (F.col("id") != F.col("first"))).select("first", "id")

    few = holders.filter(F.col("holders") <= PAIRED_HOLDERS).select("ngram", "class", "id", "n", "room")
    needed = (F.col("n") + F.col("n2")) * percent
    pairs = few.join(few.toDF("ngram", "class", "id2", "n2", "room2"), ["ngram", "class"]).filter(
        (F.col("id") < F.col("id2")) & (F.least("room", "room2") * (100 + percent) >= needed)).select(
        "id", "id2", needed.alias("needed")).distinct()
    bins = sets.select("id", "bins")
    common = sum((F.least(F.get("bins", F.lit(k)), F.get("bins2", F.lit(k))) for k in range(BINS)), F.lit(0))
    close = pairs.join(bins, "id").join(bins.toDF("id2", "bins2"), "id2").filter(common * (100 + percent) >= F.col("needed"))
    links = stored(close.select("id", "id2", "needed").union(
        crowds.distinct().withColumn("needed", F.lit(None).cast("long"))), "possible-links")
    discard(holders)
    return links


def range_counts(ngrams: np.ndarray) -> np.ndarray:
    """N-grams per range of hashes: 2 to 4 a range on average, then halving the ranges down to one."""
    levels = max(len(ngrams).bit_length() - 2, 0)
    counts = [np.bincount((ngrams >> np.uint64(1)) >> np.uint64(63 - levels), minlength=1 << levels)]
    while len(counts[-1]) > 1:
        counts.append(counts[-1].reshape(-1, 2).sum(axis=1))
    return np.concatenate(counts)


def most_shared(a: Column, b: Column) -> Column:
    """Bound on the n-grams that two sets share, from the finest ``range_counts`` that both have."""
    ranges = F.least(F.size(a), F.size(b)) + 1  # twice their number

    def at(counts: Column) -> Column:
        return F.slice(counts, F.size(counts) + 2 - ranges, (ranges / 2).cast("int"))

    return F.aggregate(F.zip_with(at(a), at(b), lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)


def _close_links(possible: DataFrame, nodes: DataFrame, rows: DataFrame, length: int, percent: int) -> DataFrame:
    """The possible links without those whose counts over fine ranges rule out the overlap they need."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHasher()
        for batch in in_slices(batches):
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "hash": batch["hash"].to_numpy(),
                                "counts": [range_counts(ngram_set(hasher, text, length)) for text in batch["text"]]})

    pairs = possible.filter("needed is not null")
    ends = pairs.select("id").union(pairs.select("id2")).distinct().toDF("node").join(nodes, "node")
    slot = F.pmod(F.xxhash64("id", "hash"), F.lit(1 << SLOT_BITS))
    counts = only_slots(rows, slot, ends, slot).mapInPandas(
        counted, f"id {rows.schema['id'].dataType.simpleString()}, hash long, counts array<int>").dropDuplicates(["id", "hash"])
    counts = stored(counts.join(ends, ["id", "hash"]).select("node", "counts"), "range-counts")
    both = pairs.join(counts.toDF("id", "a"), "id").join(counts.toDF("id2", "b"), "id2")
    close = both.filter(most_shared(F.col("a"), F.col("b")) * (100 + percent) >= F.col("needed"))
    links = stored(close.select("id", "id2").union(possible.filter("needed is null").select("id", "id2")), "close-links")
    discard(counts)
    return links


def _tiles(groups: DataFrame, percent: int) -> DataFrame:
    """id and tile of every document: any two of a group that may be linked meet in one tile.

    A group of one block is one tile. Larger ones are cut by set size into classes a factor of
    the least similarity apart, and these by hash into blocks; linked sets lie in one class or in
    two neighbouring ones.
    """
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_NGRAMS)).alias("blocks")
    sized = groups.join(groups.groupBy("component").agg(blocks), "component")
    sized = sized.withColumn("class", F.when(F.col("blocks") > 1, _size_class(percent)).otherwise(0)).drop("blocks")
    cells = sized.groupBy("component", "class").agg(blocks)
    placed = sized.join(cells, ["component", "class"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    blocks = cells.select("component", "class", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    other = blocks.toDF("component", "class2", "block2")
    pairs = blocks.join(other, "component").filter(
        (F.col("class2") == F.col("class") + 1) | (F.col("class2") == F.col("class")) & (F.col("block2") >= F.col("block")))
    tile = F.struct("component", "class", "block", "class2", "block2").alias("tile")
    members = pairs.select("component", "class", "block", tile, F.lit(0).alias("side")).union(
        pairs.filter((F.col("class") != F.col("class2")) | (F.col("block") != F.col("block2")))
        .select("component", F.col("class2"), F.col("block2"), tile, F.lit(1).alias("side")))
    return placed.join(members, ["component", "class", "block"]).select("id", "tile", "side")


def overlaps(sets: list[np.ndarray], cut: int) -> np.ndarray:
    """How many n-grams each of the first ``cut`` sets shares with each of the others, or with each of all if none are left."""
    others = slice(cut if cut < len(sets) else 0, None)
    total = np.zeros((cut, len(sets[others])), dtype=np.float32)
    ranges = sum(map(len, sets)) // NGRAMS_AT_ONCE + 1
    bounds = np.array([(k << 64) // ranges for k in range(1, ranges)], dtype=np.uint64)
    cuts = [[0, *np.searchsorted(s, bounds), len(s)] for s in sets]
    for k in range(ranges):
        parts = [s[c[k]:c[k + 1]] for s, c in zip(sets, cuts)]
        document = np.repeat(np.arange(len(sets)), [len(part) for part in parts])
        _, column, df = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = df[column] > 1
        document, column = document[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        document, column = document[order], column[order]
        for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS_AT_ONCE):
            a, b = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
            incidence = np.zeros((len(sets), COLUMNS_AT_ONCE), dtype=np.float32)
            incidence[document[a:b], column[a:b] - first] = 1
            total += incidence[:cut] @ incidence[others].T
    return total


def _tile_links(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the tile's two blocks, or within its only one, as a spanning forest."""
    tile = tile.sort_values(["side", "id"])
    sets = [np.frombuffer(s, dtype=np.uint64) for s in tile["ngrams"]]
    ids, cut = tile["id"].to_numpy(), int((tile["side"] == 0).sum())
    shared = overlaps(sets, cut)
    sizes = np.array([len(s) for s in sets])
    first = cut if cut < len(sets) else 0
    group = np.arange(len(sets))
    links = []
    for i in range(cut):
        linked = first + np.flatnonzero(100 * shared[i] >= percent * (sizes[i] + sizes[first:] - shared[i]))
        found, at = np.unique(group[linked], return_index=True)
        new = found != group[i]
        links += [(ids[i], ids[j]) for j in linked[at[new]]]
        group[np.isin(group, found[new])] = group[i]
    return pd.DataFrame(links, columns=["a", "b"])


def _grouped(docs: DataFrame, id_col: str, text_col: str, ngram_words: int, percent: int) -> DataFrame:
    """id, hash (of the text), n and component_id of every row.

    Each distinct set is a node of its own, so texts that share an id are told apart.
    """
    text = text_bytes(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    summaries = _summaries(rows, kind, ngram_words, percent)
    equal = stored(summaries.filter("n > 0 and id is not null").groupBy("n", "s1", "s2").agg(
        F.min(F.struct("id", "hash")).alias("first"), F.first("rare").alias("rare"), F.first("bins").alias("bins")
    ).withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    sets = equal.select(F.col("node").alias("id"), "n", "rare", "bins")
    possible = _possible_links(sets, percent)
    nodes = equal.select("node", "first.*")
    close = _close_links(possible, nodes, rows, ngram_words, percent)
    discard(possible)
    coarse = components(close).withColumnRenamed("node", "id")
    discard(close)
    tiles = _tiles(sets.select("id", "n").join(coarse, "id"), percent).withColumnRenamed("id", "node")
    tiles = stored(tiles.join(nodes, "node"), "tiles")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHasher()
        for batch in in_slices(batches):
            sets = [ngram_set(hasher, text, ngram_words).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "hash": batch["hash"].to_numpy(), "ngrams": sets})

    slot = F.pmod(F.xxhash64("id", "hash"), F.lit(1 << SLOT_BITS))
    # Repeated rows are one set, which a tile needs once.
    wanted = only_slots(rows, slot, tiles, slot).mapInPandas(
        hashed, f"id {kind}, hash long, ngrams binary").dropDuplicates(["id", "hash"])
    links = wanted.join(tiles, ["id", "hash"]).select(F.col("node").alias("id"), "tile", "side", "ngrams").groupBy(
        "tile").applyInPandas(lambda tile: _tile_links(tile, percent), "a long, b long")
    linked = equal.select("node", "n", "s1", "s2", "first.id").join(components(links), "node", "left").select(
        "n", "s1", "s2", "id", F.coalesce("component", "node").alias("component"))
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    named = linked.join(least, "component").select("n", "s1", "s2", "component_id")
    return summaries.join(named, ["n", "s1", "s2"], "left").select(
        "id", "hash", "n", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          ngram_words: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """id, n_shingles and component_id (the smallest id reachable by links) of every row.

    Texts are lower-cased (A-Z) and split at ASCII white space; two link when their sets of
    word n-grams have a Jaccard similarity of ``percent`` or more. Null texts and texts without
    words have no n-grams and link with nothing. Repeated rows are grouped together. Rows with a null id
    take no part and have a null component. An empty table gives an empty result.
    """
    grouped = _grouped(docs, id_col, text_col, ngram_words, percent)
    return grouped.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         ngram_words: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """The input without the near duplicates of texts that have a smaller id.

    Rows that share the smallest id of their group all stay, and so do rows with a null id.
    Of different texts under one id, only the near duplicates go.
    """
    dropped = _grouped(docs, id_col, text_col, ngram_words, percent).filter(F.col("component_id") != F.col("id")).select(
        F.col("id").alias("_dropped"), F.col("hash").alias("_hash"))
    same = (docs[id_col] == dropped["_dropped"]) & (F.xxhash64(text_bytes(docs[text_col])) == dropped["_hash"])
    return docs.join(dropped, same, "left_anti")


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate documents that every document belongs to."""
    return near_duplicate_groups(documents(spark, tables_dir))
