"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.bin_completion import Slots, pack_lengths
from courtside.llm.scratch import stored
from courtside.llm.token_files import text_batches
from courtside.llm.tokens import tokenizer_path, word_encoder

SEQUENCE_TOKENS = 2048
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document's ids: only documents over ``capacity`` are cut, each ``capacity`` ids."""

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary)
        for frame in text_batches(frames):
            ids, starts = encoder.encode(frame["text"].tolist(), end_id)
            sizes = np.diff(starts)
            many = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), many)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
            start = piece * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            at = starts[:-1][doc] + start
            raw = ids.astype("<u4")
            crcs = [zlib.crc32(raw[a:b].tobytes()) for a, b in zip(at, at + length, strict=True)]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"].astype("Int64").to_numpy()[doc],
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": length,
                    "ids_crc32": np.array(crcs, np.int64),
                }
            )

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECES)


def rank_within(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Number the rows of each ``key`` from 0 in column ``rank``, a common key over many tasks.

    Rows are dealt into as many parts as the session shuffles to, numbered
    inside each part, and raised by the number of the key's rows in earlier parts.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    counts = dealt.groupBy(key, "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(key, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = F.row_number().over(Window.partitionBy(key, "part").orderBy(*order)) - 1
    ranked = dealt.withColumn("inside", inside).join(bases, [key, "part"])
    return ranked.withColumn("rank", F.col("inside") + F.col("base")).drop("part", "inside", "base")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document's pieces into as few sequences of ``capacity`` ids as the search finds.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null text is an
    empty one, of the end id alone. Repeated rows are packed each, as are rows
    with a null ``doc_id``. An empty table gives no rows. The piece lengths are
    counted, at most ``capacity`` numbers, the bins are planned from the
    counts, and each piece finds its place by its rank among those as long.
    """
    pieces = stored(cut_documents(docs, vocabulary, end_id, capacity), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots = Slots.of(pack_lengths(counts, capacity))

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["sequence_id"], frame["offset"] = slots.place(frame["length"].to_numpy(), frame.pop("rank").to_numpy())
            yield frame

    ranked = rank_within(pieces, "length", ["doc_id", "piece", "ids_crc32"])
    names = [field.split()[0] for field in PIECES.split(", ")]
    return ranked.select(*names, "rank").mapInPandas(placed, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path())
