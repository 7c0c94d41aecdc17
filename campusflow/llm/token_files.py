"""Token ids in seekable zstandard files.

Each document is one independent zstandard frame of little-endian unsigned
32-bit ids. A file ends with two skippable frames: an Arrow table of its document
ids, and the seek table of the public seekable format (sizes and a checksum for
each frame), so any zstandard tool unpacks the files and a reader fetches single
documents without touching the others.

Spark's own text writer commits the files, hence a retried or speculative task
leaves no half-written ones. It puts a separator after each record; here that is
the magic number with which a seek table ends, and each record gets its own file.

Defined results: a null or empty text is a document that holds just the end
token; rows with equal ids follow each other, ordered by a hash of their text;
null ids come first; an empty table gives no documents; other columns are ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import stored
from campusflow.llm.tokens import default_tokenizer, encoder
from campusflow.session import new_work_dir

END_TOKEN = 2
#: Compressed size at which a new file begins; one document is never split.
FILE_BYTES = 8 << 20

# Constants of the zstandard seekable format.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_END = struct.pack("<I", 0x8F92EAB1)
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def file_bytes(frames: list[bytes], entries: list[tuple[int, int, int]], ids: list, place: tuple[int, int]) -> bytes:
    """A whole file but for its last four bytes, SEEKABLE_END."""
    sink = pa.BufferOutputStream()
    index = pa.table({"id": pa.array(ids, pa.int64())}).replace_schema_metadata({"partition": str(place[0]), "file": str(place[1])})
    with pa.ipc.new_stream(sink, index.schema) as writer:
        writer.write_table(index)
    body = sink.getvalue().to_pybytes()
    index_frame = struct.pack("<II", INDEX_MAGIC, len(body)) + body
    table = np.array([*entries, (len(index_frame), 0, checksum(b""))], ENTRY).tobytes()
    footer = struct.pack("<IB", len(entries) + 1, HAS_CHECKSUMS)
    head = struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(footer) + len(SEEKABLE_END))
    return b"".join([*frames, index_frame, head, table, footer])


def read_file(data: bytes, wanted: frozenset | None = None) -> tuple[tuple[int, int], pd.DataFrame]:
    """(partition, file) and the documents (id, start, ids) of a file, or only the wanted ones.

    ``start`` counts the tokens before the document in this file.
    """
    if data[-4:] != SEEKABLE_END:
        raise ValueError("not a seekable zstandard file")
    count, _ = struct.unpack("<IB", data[-9:-4])
    entries = np.frombuffer(data[-9 - count * ENTRY.itemsize:-9], ENTRY)
    ends = np.cumsum(entries["packed"], dtype=np.int64)
    index = pa.ipc.open_stream(data[ends[-2] + 8 if count > 1 else 8:ends[-1]]).read_all()
    starts = (np.cumsum(entries["size"], dtype=np.int64) - entries["size"]) // 4
    unpack, rows = zstandard.ZstdDecompressor().decompress, []
    for n, doc in enumerate(index["id"].to_pylist()):
        if wanted is None or doc in wanted:
            ids = unpack(data[ends[n] - entries["packed"][n]:ends[n]], max_output_size=int(entries["size"][n]))
            if checksum(ids) != entries["checksum"][n]:
                raise ValueError(f"checksum of document {doc} does not match")
            rows.append((doc, int(starts[n]), ids))
    meta = index.schema.metadata
    return (int(meta[b"partition"]), int(meta[b"file"])), pd.DataFrame(rows, columns=["id", "start", "ids"]).astype({"id": "Int64"})


def write_tokens(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                 end_token: int = END_TOKEN) -> None:
    """Encode documents and write them to a new folder in ascending order of id."""
    tokenizer = tokenizer or default_tokenizer()

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, pack = encoder(tokenizer).encode, zstandard.ZstdCompressor(level=1).compress
        partition, number = TaskContext.get().partitionId(), 0
        frames, entries, ids, size = [], [], [], 0
        for batch in batches:
            for doc, value in zip(batch["id"].astype("Int64"), batch["text"]):
                raw = encode(value).tobytes() + struct.pack("<I", end_token)
                frames.append(pack(raw))
                entries.append((len(frames[-1]), len(raw), checksum(raw)))
                ids.append(None if doc is pd.NA else int(doc))
                size += len(frames[-1])
                if size >= FILE_BYTES:
                    yield pd.DataFrame({"file": [file_bytes(frames, entries, ids, (partition, number))]})
                    frames, entries, ids, size, number = [], [], [], 0, number + 1
        if frames:
            yield pd.DataFrame({"file": [file_bytes(frames, entries, ids, (partition, number))]})

    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    tie = F.xxhash64("text")
    ordered = source.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
    (ordered.mapInPandas(files, "file binary").select(F.col("file").cast("string")).write
     .option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", SEEKABLE_END.decode("latin-1")).text(path))


def read_tokens(spark: SparkSession, path: str, wanted: list[int] | None = None) -> DataFrame:
    """(partition, file, id, start, ids) of all or the wanted documents; ids are bytes, start counts within the file."""
    chosen = None if wanted is None else frozenset(wanted)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                (partition, number), rows = read_file(data, chosen)
                rows.insert(0, "partition", partition)
                rows.insert(1, "file", number)
                yield rows

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(documents, "partition int, file int, id long, start long, ids binary")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write a folder's ``documents`` as token files, read them back and sum up each document."""
    path = f"{new_work_dir(spark, 'token-files')}/data"
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
    docs = stored(read_tokens(spark, path).select("partition", "file", F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                                  F.crc32("ids").alias("ids_crc32")), "token-digests")
    before = Window.orderBy("partition", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.groupBy("partition", "file").agg(F.sum("n_tokens").alias("n")).select(
        "partition", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return docs.join(files, ["partition", "file"]).select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
