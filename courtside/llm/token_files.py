"""Documents as files of token ids, with the document boundaries in near-minimal space.

A file holds a run of documents in ascending ``doc_id`` order: five header
numbers, the documents' ids, their boundaries (both as Elias-Fano sequences)
and then the token ids one after another, two bytes each where the vocabulary
allows it. A line feed closes the file. Files follow each other by the
partition and number in their headers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.elias_fano import EliasFano
from courtside.llm.tokens import tokenizer_path, word_encoder
from courtside.operators.materialize import scratch_folder

IDS_PER_FILE = 8_000_000
HEADER = "partition long, number long, n_null long, id_bytes long, n_ids long"
BATCH_CHARS = 2_000_000
DOCUMENTS_PER_RANGE = 5_000


def pack_file(partition: int, number: int, doc_ids: list[int | None], starts: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's bytes; ``starts`` has the boundary after the last document too."""
    known = [d for d in doc_ids if d is not None]
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    header = np.array([partition, number, len(doc_ids) - len(known), width, len(ids)], "<i8")
    parts = [EliasFano.of(np.array(known, np.int64)).to_bytes(), EliasFano.of(starts).to_bytes()]
    return b"".join([header.tobytes(), *parts, ids.astype(f"<u{width}").tobytes()])


def unpack_file(data: bytes) -> tuple[tuple[int, int], list[int | None], EliasFano, np.ndarray]:
    """(partition, number), document ids, boundaries and token ids of a file."""
    partition, number, n_null, width, n_ids = (int(x) for x in np.frombuffer(data, "<i8", 5))
    known, at = EliasFano.from_bytes(data, 40)
    starts, at = EliasFano.from_bytes(data, at)
    return (partition, number), [None] * n_null + known.values().tolist(), starts, np.frombuffer(data, f"<u{width}", n_ids, at)


def text_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in batches of bounded text."""
    for frame in frames:
        size = frame["text"].str.len().fillna(0).cumsum() // BATCH_CHARS
        for _, part in frame.groupby(size.to_numpy(), sort=True):
            yield part


def document_bounds(docs: DataFrame) -> np.ndarray:
    """The last ``doc_id`` of each range but the last, with about as many documents in each; only the ids are read."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(tasks, 1 + docs.count() // DOCUMENTS_PER_RANGE)
    if ranges == 1:
        return np.zeros(0, np.int64)
    shares = [i / ranges for i in range(1, ranges)]
    return np.array(docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or [], np.int64)


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int, bounds: np.ndarray) -> DataFrame:
    """(doc_id, range, id_bytes, ids): every row's token ids, ``id_bytes`` bytes each, encoded where the row is read.

    ``range`` numbers the ranges of ``doc_id`` that ``bounds`` part; rows without one are in the first.
    """

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(vocabulary)
        width = np.dtype(encoder.kind).itemsize
        for frame in text_batches(frames):
            ids, starts = encoder.encode(frame["text"].tolist(), end_id)
            data = ids.astype(f"<u{width}").tobytes()
            cut = [data[width * a : width * b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
            doc_id = frame["doc_id"].astype("Int64")
            part = np.where(doc_id.isna(), 0, np.searchsorted(bounds, doc_id.fillna(0).to_numpy(np.int64)))
            yield pd.DataFrame({"doc_id": doc_id.array, "range": part, "id_bytes": width, "ids": cut})

    return docs.select("doc_id", "text").mapInPandas(encoded, "doc_id long, range int, id_bytes int, ids binary")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, ids_per_file: int = IDS_PER_FILE) -> None:
    """Encode ``doc_id`` and ``text`` of every row and write the files into ``folder``.

    A null text is an empty one: its document is the end id alone. Rows with a
    null ``doc_id`` come first; rows that share a ``doc_id`` are all kept, side
    by side. No rows give no documents. Other columns are ignored.
    """

    def files(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition, number = TaskContext.get().partitionId(), 0
        docs_in, ids_in, ends, total = [], [], [0], 0

        def packed() -> pd.DataFrame:
            data = pack_file(partition, number, docs_in, np.array(ends), np.concatenate(ids_in))
            return pd.DataFrame({"data": [data]})

        for frame in frames:
            for doc_id, width, ids in zip(frame["doc_id"].astype("Int64"), frame["id_bytes"], frame["ids"], strict=True):
                docs_in.append(None if pd.isna(doc_id) else int(doc_id))
                ids_in.append(np.frombuffer(ids, f"<u{width}"))
                total += len(ids_in[-1])
                ends.append(total)
                if total >= ids_per_file:
                    yield packed()
                    number += 1
                    docs_in, ids_in, ends, total = [], [], [0], 0
        if docs_in:
            yield packed()

    # Ids take half the room of texts in the shuffle, which brings each range of documents to one task.
    bounds = document_bounds(docs)
    encoded = encode_documents(docs, vocabulary, end_id, bounds)
    ordered = encoded.repartitionById(len(bounds) + 1, F.col("range")).sortWithinPartitions("doc_id")
    # A text row is written byte for byte, so one row per file gives binary files on any store.
    data = ordered.mapInPandas(files, "data binary").select(F.col("data").cast("string"))
    data.write.option("maxRecordsPerFile", 1).text(folder)


def _header(name: str, at: int) -> F.Column:
    """A header number of a file, read without Python."""
    little = F.reverse(F.expr(f"transform(sequence(0, 7), i -> substring(hex(substring(content, {at + 1}, 8)), 2 * i + 1, 2))"))
    return F.conv(F.array_join(little, ""), 16, 10).cast("long").alias(name)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for data in frame["content"]:
                (partition, number), doc_ids, boundaries, ids = unpack_file(data)
                starts = boundaries.values()
                crcs = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pd.DataFrame(
                    {
                        "partition": partition,
                        "number": number,
                        "doc_id": pd.array(doc_ids, "Int64"),
                        "start": starts[:-1],
                        "n_tokens": np.diff(starts),
                        "ids_crc32": np.array(crcs, np.int64),
                    }
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    names = [field.split()[0] for field in HEADER.split(", ")]
    heads = files.select(*[_header(name, 8 * i) for i, name in enumerate(names)])
    # One row per file of millions of ids.
    order = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = heads.select("partition", "number", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("base"))
    schema = "partition long, number long, doc_id long, start long, n_tokens long, ids_crc32 long"
    found = files.select("content").mapInPandas(documents, schema)
    return found.join(bases, ["partition", "number"]).select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold per document."""
    folder = scratch_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer_path(), end_id=1)
    return read_token_files(spark, folder)
