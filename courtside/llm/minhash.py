"""Near-duplicate documents by the Jaccard similarity of their shingle sets, found through bottom-k sketches.

One hash function orders all shingles, and a document's sketch is its lowest
few. Of the lowest shingles of two similar documents together, nearly all
belong to both, so some stand in a row in both sketches. Inverted lists of such
runs bring similar documents together. The sketch of a pair's union estimates
its similarity; full sets then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.scratch import stored
from courtside.llm.token_files import text_batches
from courtside.llm.words import BY_WHITE_SPACE, number_words
from courtside.operators.joins import left_join, semi_or_anti

SHINGLE_WORDS = 3
#: Documents link if this percentage of their shingles is common to both. Below 85 the sketches would have to be longer.
MIN_PERCENT = 85
#: A pair at the limit has no run of three in common among its lowest 32 shingles in 3 of 10 million cases,
#: and an estimate under ``MIN_ESTIMATE`` in 1 of 100 million. Sets that fit in a sketch are never missed.
SKETCH = 32
RUN = 3
MIN_ESTIMATE = 0.4
#: Longer lists are compared around one member first.
SHORT_LIST = 32
BLOCK = 1000
SETS = "doc_id long, node long, n_shingles long, shingles array<long>"

_BY_WORD = BY_WHITE_SPACE.copy()
_BY_WORD[ord("A") : ord("Z") + 1] = BY_WHITE_SPACE[ord("a") : ord("z") + 1]
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: list[str | None], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of every text as sorted numbers; a shorter text is one shingle, one without words has none."""
    numbers, bounds = number_words(texts, _BY_WORD)
    found = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        own = numbers[start:end]
        size = min(words, len(own))
        mixed = np.full(len(own) - size + 1 if size else 0, size, np.uint64)
        for i in range(size):
            mixed = (mixed + own[i : i + len(mixed)]) * _MIX
            mixed ^= mixed >> np.uint64(32)
        found.append(np.unique(mixed.view(np.int64)))
    return found


def document_sets(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row's shingles, with one ``node`` for all equal sets; null for empty ones."""

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames):
            found = shingle_sets(frame["text"].tolist(), words)
            digests = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in found], np.uint64).view(np.int64)
            sizes = np.array([len(s) for s in found], np.int64)
            node = pd.Series(digests, dtype="Int64").mask(sizes == 0)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64").array, "node": node, "n_shingles": sizes, "shingles": found})

    return docs.select("doc_id", "text").mapInPandas(sets, SETS)


def _attached(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with ``column`` of both ends; a common end is spread over many tasks."""
    for end in ("a", "b"):
        pairs = left_join(pairs, table.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end, broadcast_limit=0)
    return pairs


def _probable(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose union's sketch lies in both sets to a fair part."""
    both = _attached(pairs, sketches, "sketch")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    return both.where(common >= MIN_ESTIMATE * F.size(union)).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar by their full sets."""

    def similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            kept = [
                100 * (common := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - common)
                for x, y in zip(frame["shingles_a"], frame["shingles_b"], strict=True)
            ]
            yield frame.loc[np.array(kept, bool), ["a", "b"]]

    return _attached(pairs, sets, "shingles").mapInPandas(similar, "a long, b long")


def group_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all ``sets``; link every node with a similar one to one node of its group."""
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, many = np.unique(flat, return_inverse=True, return_counts=True)
    shared = many[value] > 1
    columns, value = np.unique(value[shared], return_inverse=True)
    owner = owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(value, kind="stable")
    for first in range(0, len(columns), 4096):
        low, high = np.searchsorted(value[order], [first, first + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[order[low:high]], value[order[low:high]] - first] = 1
        common += part @ part.T
    sizes = np.array([len(s) for s in sets])
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    root = np.full(len(sets), -1)
    for start in range(len(sets)):
        reached = np.zeros(len(sets), bool)
        reached[start] = root[start] < 0
        while (new := reached & (root < 0)).any():
            root[new] = start
            reached = near[new].any(axis=0)
    other = root != np.arange(len(sets))
    return nodes[other], nodes[root[other]]


def _links_in_long_lists(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the members (key, node, listed) of each list in full, two blocks of it to a task."""
    blocks = F.ceil(F.col("listed") / BLOCK).cast("int")
    placed = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    partner = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    tasks = partner.select("key", "node", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        a, b = group_links(frame["node"].to_numpy(), frame["shingles"].tolist(), percent)
        return pd.DataFrame({"a": a, "b": b})

    full = left_join(tasks, sets, "node", broadcast_limit=0)
    return full.groupBy("key", "i", "j").applyInPandas(compare, "a long, b long")


def similar_links(sets: DataFrame, percent: int = MIN_PERCENT, short_list: int = SHORT_LIST) -> DataFrame:
    """(node, root): the groups that links between similar sets (node, shingles) make, for all sets with links.

    Members of a short list are compared with each other. Those of a long one
    are first compared with one of them. Light copies of a text become one
    group by that, and their list is done. Only lists that still hold several
    groups are compared in full.
    """
    sketches = stored(sets.groupBy("node").agg(F.first(F.slice("shingles", 1, SKETCH)).alias("sketch"), F.first(F.size("shingles")).alias("size")), "sketches")
    runs = F.expr(f"transform(sequence(0, size(sketch) - {RUN}), i -> xxhash64(slice(sketch, i + 1, {RUN})))")
    postings = sketches.where(f"size(sketch) >= {RUN}").select("node", "size", F.explode(runs).alias("key"))
    lists = stored(postings.groupBy("key").agg(F.count("*").alias("listed"), F.min("node").alias("first")).where("listed > 1"), "lists")
    members = stored(left_join(postings, lists, "key", broadcast_limit=0).where("listed IS NOT NULL"), "lists")

    short = members.where(F.col("listed") <= short_list)
    other = short.select("key", F.col("node").alias("b"), F.col("size").alias("size_b"))
    pairs = short.withColumnRenamed("node", "a").join(other.hint("shuffle_merge"), "key").where("a < b")
    near_size = 100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b")
    long = members.where(F.col("listed") > short_list)
    around = long.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b"))
    pairs = stored(pairs.where(near_size).select("a", "b").union(around).distinct(), "pairs")

    probable = stored(_probable(pairs, sketches), "pairs")
    ends = probable.select(F.explode(F.array("a", "b")).alias("node")).union(long.select("node")).distinct()
    needed = stored(semi_or_anti(sets, stored(ends, "nodes"), "node", "left_semi").groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")
    links = stored(_confirmed(probable, needed, percent), "links")
    groups = stored(connected_components(links), "groups")

    rooted = left_join(long, groups, "node", broadcast_limit=0).withColumn("root", F.coalesce("root", "node"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key", F.lit(True).alias("mixed"))
    left = stored(left_join(long, mixed, "key", broadcast_limit=0).where("mixed").select("key", "node", "listed"), "lists")
    if left.isEmpty():
        return groups
    return connected_components(links.union(_links_in_long_lists(left, needed, percent)))


def near_duplicate_sets(docs: DataFrame, percent: int = MIN_PERCENT, words: int = SHINGLE_WORDS, short_list: int = SHORT_LIST) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Rows link if at least ``percent`` of all shingles of the two are common to
    both, directly or through others; ``component_id`` is the smallest
    ``doc_id`` of the group. Equal sets are compared once. Null, empty and
    blank texts have no shingles and link with nothing. A row with a null
    ``doc_id`` belongs to its group too and never names it. Other columns are
    ignored; an empty table gives no rows.
    """
    if percent < MIN_PERCENT:
        raise ValueError(f"the sketches find pairs of at least {MIN_PERCENT} percent")
    sets = stored(document_sets(docs, words), "shingles")
    groups = similar_links(sets.where("node IS NOT NULL").select("node", "shingles"), percent, short_list)
    classes = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"))
    rooted = stored(classes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "groups")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(left_join(rooted, least, "root", broadcast_limit=0).select("node", "component_id"), "groups")
    found = left_join(sets.select("doc_id", "node", "n_shingles"), named, "node", broadcast_limit=0)
    return found.select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of shingles and group of near duplicates, of which the first is kept."""
    found = near_duplicate_sets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
