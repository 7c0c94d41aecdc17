"""Credentials in texts, also inside encoded or compressed pieces.

A worklist holds layers of a text, at first the text itself. Each layer is
scanned, then every piece of it that decodes (percent escapes, Unicode escapes,
base64 also over several lines, UTF-16, compressed data) becomes a further layer, until nothing new comes up; a
layer seen before is not taken again, which ends cycles. Layers remember which
source characters they stand for, so a secret found three layers down is reported
at its wrapping in the text.

Defined results: a null or empty text has no spans; texts are read whole;
repeated rows are treated alike; an empty table gives an empty table; compressed data
is unpacked and scanned piece by piece, so its size costs time but no memory, and a
damaged or cut-off archive is read as far as it goes.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.spans import SPAN_ARRAYS, Layer, Span, add_hidden, span_count, span_frame, span_list, spans_column

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{16,}|[A-Za-z0-9_-]{16,})={0,2}(?![A-Za-z0-9+/_=-])")
#: Base64 that goes on in the next line, which may be indented or quoted.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t>]*[A-Za-z0-9+/_-]+)+={0,2}")
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: The shortest secret has 12 characters, so bytes without such a run hold none, encoded or not.
READABLE = re.compile(rb"[\t\r\n -~]{12}|(?:[\t\r\n -~]\0){11}")
UTF16 = re.compile(r"(?:[\t\r\n -~]\0){11,}[\t\r\n -~]?|(?:\0[\t\r\n -~]){12,}")
#: Bytes of unpacked data scanned at once, and how many of them the next piece repeats at least.
PIECE = 8 << 20
OVERLAP = 64 << 10
UNPACKERS = [((b"\x1f\x8b", b"\x78"), lambda: zlib.decompressobj(47)), ((b"BZh",), bz2.BZ2Decompressor),
             ((b"\xfd7zXZ\x00",), lzma.LZMADecompressor)]


def secrets(text: str) -> list[tuple[str, int, int]]:
    """Secrets that show as written."""
    found = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def as_text(data: bytes) -> str:
    """Bytes as text, whatever they hold: secrets are ASCII, which Latin-1 reads as UTF-8 does."""
    return data.decode("latin-1")


def unpacker(data: bytes):
    """A new decompressor for data that begins like compressed data, else None."""
    return next((make() for starts, make in UNPACKERS if data.startswith(starts)), None)


def members(data: Iterable[bytes]) -> Iterator[bytes]:
    """Unpack a stream of compressed members one after the other; ends where it is damaged or cut off."""
    machine = None
    for part in data:
        machine = machine or unpacker(part)
        while machine:
            try:
                out = machine.decompress(part, PIECE)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return
            if out:
                yield out
            if machine.eof:
                part = machine.unused_data
                machine = unpacker(part)
                continue
            part = getattr(machine, "unconsumed_tail", b"")
            if not part and not out:
                break  # it needs more
        if not machine:
            return


def unpacked(data: Iterable[bytes]) -> Iterator[bytes]:
    """Data below any compression, part by part."""
    data = iter(data)
    first = next(data, b"")
    if unpacker(first):
        inner = members(chain([first], data))
        if (start := next(inner, None)) is not None:
            yield from unpacked(chain([start], inner))
            return
    yield first
    yield from data


def readable_pieces(data: Iterable[bytes]) -> Iterator[str]:
    """Unpacked data as text pieces; each repeats the end of the one before, from a white space on."""
    kept = ""
    for part in data:
        if kept or READABLE.search(part):
            text = kept + as_text(part)
            yield text
            at = max(len(text) - OVERLAP, 0)
            kept = text[max(text.rfind(" ", 0, at), text.rfind("\n", 0, at), 0):]


def base64_pieces(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of base64 pieces, each as its lines: every line alone, and lines of one width with a shorter last one."""
    for m in BASE64.finditer(text):
        yield [m.span()]
    for m in WRAPPED.finditer(text) if "\n" in text else ():
        lines = [line.span() for line in LINE.finditer(text, *m.span())]
        widths = [end - start for start, end in lines]
        first = 0
        while first < len(lines):
            after = first + 1
            while after < len(lines) and widths[after] == widths[first]:
                after += 1
            last = after + (after < len(lines) and widths[after] < widths[first])
            if last - first > 1:
                yield lines[first:last]
            first = after


def from_base64(layer: Layer, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """What a base64 piece holds; each byte stands for the lines it comes from, and what was compressed for all of them."""
    body = "".join(layer.text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
    body = body[:len(body) - (len(body) % 4 == 1)]
    data = base64.b64decode(body + "=" * (-len(body) % 4))
    places = np.array([layer.source(*line) for line in lines])
    if unpacker(data):
        found = False
        for text in readable_pieces(unpacked(members([data]))):
            found = True
            yield Layer(text, np.broadcast_to(places[0, 0], len(text)), np.broadcast_to(places[-1, 1], len(text)))
        if found:
            return
    if READABLE.search(data):
        bits = 8 * np.arange(len(data))
        ends = np.cumsum([b - a for a, b in lines])
        yield Layer(as_text(data), places[np.searchsorted(ends, bits // 6, "right"), 0], places[np.searchsorted(ends, (bits + 7) // 6, "right"), 1])


def from_percent(m: re.Match) -> str:
    return as_text(bytes.fromhex(m[0].replace("%", "")))


def from_escape(m: re.Match) -> str:
    if m[0][1] == "x":
        return as_text(bytes.fromhex(m[0].replace("\\x", "")))
    return bytes.fromhex(m[0].replace("\\u", "")).decode("utf-16-be", "replace")


def inner_layers(layer: Layer) -> Iterator[Layer]:
    """What a layer holds in encoded form."""
    text = layer.text
    if "%" in text:
        yield layer.rewrite(PERCENT, from_percent)
    if "\\" in text:
        yield layer.rewrite(ESCAPE, from_escape)
    for m in UTF16.finditer(text) if "\0" in text else ():
        every = slice(m.start() + (m[0][0] == "\0"), m.end(), 2)
        yield Layer(text[every], layer.starts[every], layer.ends[every])
    for lines in base64_pieces(text):
        yield from from_base64(layer, lines)


def layer_print(layer: Layer) -> tuple[bytes, int, int]:
    """Tells layers apart without keeping their texts."""
    digest = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
    return digest, int(layer.starts[0]), int(layer.ends[-1])


def find_spans(text: str | None) -> list[Span]:
    """Spans of secrets, by start, then kind."""
    if not text:
        return []
    base, whole = [(*s, True) for s in secrets(text)], Layer.of(text)
    seen, work, hidden = set(), [inner_layers(whole)], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer is not whole and (mark := layer_print(layer)) not in seen:
            seen.add(mark)
            hidden |= {(kind, *layer.source(a, b)) for kind, a, b in secrets(layer.text)}
            work.append(inner_layers(layer))
    return sorted(add_hidden(base, hidden), key=lambda s: (s[1], KINDS.index(s[0])))


def with_spans(docs: DataFrame, name: str = "spans", text: str = "text") -> DataFrame:
    """Add a column of spans: structs of kind, start, end and base (found as written)."""
    def spans_of(texts: pd.Series) -> pd.DataFrame:
        return span_frame(map(find_spans, texts))

    return docs.withColumn(name, F.pandas_udf(spans_of, SPAN_ARRAYS)(F.col(text))).withColumn(name, spans_column(F.col(name)))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of a folder's ``documents`` table."""
    docs = with_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    spans = F.col("spans")
    return docs.select("doc_id", *(span_count(spans, k).alias(f"n_{k}") for k in KINDS),
                       F.sha2(span_list(spans, base_only=True), 256).alias("base_sha256"), span_list(spans).alias("spans"))
