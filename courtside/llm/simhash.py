"""Near-duplicate documents by SimHash fingerprints, compared around the words of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most
one bit of either the first or the second 31 bits. Every 31-bit string lies
within one bit of exactly one word of the Hamming code of that length, its
home. So one fingerprint's home is at most two bits from the other
fingerprint: copying each fingerprint to all code words within two bits (at
most 16) brings every such pair together at some word, where it is compared
in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.scratch import stored
from courtside.llm.token_files import text_batches

SHINGLE_WORDS = 3
HASH_SEED = 42
#: The anchors below are laid out for this many differing bits.
MAX_BITS = 3
BLOCK = 31


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Bit by bit the majority over the hashes of all word shingles, repeats included; 0 without a word.

    Only A-Z are lower-cased, and only ASCII white space parts words.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = list(map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))) or [b" ".join(found)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(shingles))
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return int(np.packbits(2 * bits > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row's text, as a signed number."""

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames):
            bits = np.array([fingerprint(t, words) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "bits": bits.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(found, "doc_id long, bits long")


def _code_words(block: Column) -> Column:
    """The Hamming code words within two bits of a 31-bit string, its home first."""
    syndrome = F.lit(0)
    for bit in range(5):
        mask = sum(1 << (i - 1) for i in range(1, BLOCK + 1) if i >> bit & 1)
        syndrome += F.bit_count(block.bitwiseAND(F.lit(mask))) % 2 * (1 << bit)

    def flipped(word: Column, place: Column) -> Column:
        return word.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), place - 1))

    pairs = F.filter(F.sequence(F.lit(1), F.lit(BLOCK)), lambda i: i < i.bitwiseXOR(syndrome))
    two_off = F.transform(pairs, lambda i: flipped(flipped(block, i), i.bitwiseXOR(syndrome)))
    return F.when(syndrome == 0, F.array(block)).otherwise(F.concat(F.array(flipped(block, syndrome)), two_off))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): the ``doc_id`` of every two rows of distinct ``bits`` that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors find pairs of at most {MAX_BITS} differing bits")
    blocks = [F.col("bits").bitwiseAND(F.lit((1 << BLOCK) - 1)), F.shiftrightunsigned("bits", BLOCK).bitwiseAND(F.lit((1 << BLOCK) - 1))]
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), _code_words(b).alias("words")) for i, b in enumerate(blocks)]))
    near = prints.select("doc_id", "bits", each.alias("at")).select("doc_id", "bits", "at.*")
    home = near.select(F.col("doc_id").alias("a"), F.col("bits").alias("x"), "block", F.col("words")[0].alias("word"))
    copies = near.select(F.col("doc_id").alias("b"), F.col("bits").alias("y"), "block", F.explode("words").alias("word"))
    pairs = home.join(copies.hint("shuffle_merge"), ["block", "word"])
    return pairs.where((F.col("x") < F.col("y")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id) for every row: its fingerprint and the smallest ``doc_id`` linked to it.

    Rows link if their fingerprints differ in at most ``max_bits`` bits,
    directly or through others. Rows of one fingerprint are compared once.
    Texts without a word, null ones too, share fingerprint 0. A row with a null
    ``doc_id`` belongs to the group of its fingerprint. Other columns are
    ignored; an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    groups = connected_components(close_pairs(distinct.where("doc_id IS NOT NULL"), max_bits))
    joined = distinct.join(groups, distinct["doc_id"] == groups["node"], "left")
    classes = joined.select("bits", F.coalesce("root", "doc_id").alias("component_id"))
    return prints.join(classes, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Of each group of near duplicates the row with the smallest ``doc_id``, unchanged.

    Of rows that share a ``doc_id`` one stays. Rows without one cannot be told
    from their copies and all stay.
    """
    found = near_duplicates(docs, words, max_bits)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    same = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    kept = docs.join(copies, "doc_id", "left_anti").select("*", F.row_number().over(same).alias("_copy"))
    return kept.where("_copy = 1 OR doc_id IS NULL").select(*docs.columns)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint as 16 hexadecimal digits, and its group of near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
