"""Secrets in documents, in plain sight or wrapped in layers of encoding.

A text is the first entry of a work list.  Each entry is searched for secrets and
then unwrapped: URL and Unicode escapes, base64 runs and compressed streams each
add what they hold as a new entry, until nothing new comes up.  An entry that
was seen before at the same place is left out, so data that unpacks to itself ends.
Every character of an entry knows its place in the document, and so does a secret
found any number of layers deep.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Kinds of secrets, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex")
#: Bytes unpacked from the compressed streams of one document; a stream beyond that is counted as unread.
MOST_UNPACKED = 1 << 26

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\+(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))|&#(?:[xX]([0-9A-Fa-f]{1,6})|([0-9]{1,7}));")
_ESCAPE_START = re.compile(r"%|\\+|&")
#: 22 characters hold 16 bytes, the shortest secret; encoders may break lines.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{22,}(?:\r?\n[A-Za-z0-9+/_-]+)*")
_PACKED = re.compile("\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")  # first bytes of gzip and zlib streams
_READABLE = re.compile(rb"[\x20-\x7e]{16,}|\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")

_RESULT = "struct<secrets:array<struct<kind:string,start:long,end:long,layers:string>>,n_unread:long>"


class _Layer(NamedTuple):
    """A text, where each of its characters starts and ends in the document, and how it was unwrapped."""
    text: str
    starts: np.ndarray | range
    ends: np.ndarray | range
    way: str


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    for m in _ASSIGN.finditer(text):
        if m.end() - m.start(2) >= 12:
            yield "assign", m.start(), m.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def _unescaped(layer: _Layer) -> Iterator[_Layer]:
    """The text with all escapes undone.

    It is built from its end, so that an escape made of escapes is complete when
    its first character is reached, and any depth takes one pass.
    """
    text = layer.text
    if not _ESCAPE.search(text):
        return
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    out, first, last = np.empty_like(codes), np.empty(len(codes), np.int64), np.empty(len(codes), np.int64)
    top = at = len(codes)
    for mark in reversed([(0, 0)] + [m.span() for m in _ESCAPE_START.finditer(text)]):
        size = at - mark[0]
        top -= size
        out[top:top + size] = codes[mark[0]:at]
        first[top:top + size] = last[top:top + size] = np.arange(mark[0], at)
        at = mark[0]
        while hit := _ESCAPE.match(out[top:top + mark[1] - mark[0] + 10].tobytes().decode("utf-32-le")):
            by_hex = hit[1] or hit[2] or hit[3] or hit[4]
            code = int(by_hex, 16) if by_hex else int(hit[5])
            start, top = first[top], top + hit.end() - 1
            out[top], first[top] = code if code < 0xD800 else 0xFFFD, start
    spots = np.asarray(layer.starts)[first[top:]], np.asarray(layer.ends)[last[top:]]
    yield _Layer(out[top:].tobytes().decode("utf-32-le"), *spots, f"{layer.way}>escapes")


def _from_base64(layer: _Layer) -> Iterator[_Layer]:
    """Readable or compressed content of base64 runs, which may start up to three characters late."""
    for run in _BASE64.finditer(layer.text):
        kept = np.array([i for i, c in enumerate(run[0], run.start()) if c not in "\r\n"])
        letters = run[0].translate({13: None, 10: None, ord("-"): "+", ord("_"): "/"})
        for shift in range(4):
            part = letters[shift:]
            data = base64.b64decode(part + "A" * (-len(part) % 4))[:len(part) * 3 // 4]
            if _READABLE.search(data):
                byte = np.arange(len(data))
                at = shift + byte // 3 * 4 + byte % 3
                yield _Layer(data.decode("latin-1"), np.asarray(layer.starts)[kept[at]], np.asarray(layer.ends)[kept[at + 1]],
                             f"{layer.way}>base64")


def _unpacked(layer: _Layer, room: int) -> Iterator[_Layer | None]:
    """Content of compressed streams; None for one with more than ``room`` bytes."""
    streams = list(_PACKED.finditer(layer.text))
    data = memoryview(layer.text.encode("latin-1", "replace")) if streams else b""
    for stream in streams:
        reader, parts, at = zlib.decompressobj(wbits=47), [], stream.start()
        size = 0
        try:
            while at < len(data) and not reader.eof and size <= room:
                piece = reader.unconsumed_tail or data[at:at + 65536]
                at += 0 if reader.unconsumed_tail else len(piece)
                parts.append(reader.decompress(piece, room + 1))
                size += len(parts[-1])
        except zlib.error:  # not a stream, or a damaged one: what came before still counts
            pass
        if size > room:
            yield None
        elif size:
            room -= size
            end = at - len(reader.unused_data)
            whole = layer.starts[stream.start()], layer.ends[end - 1]
            yield _Layer(b"".join(parts).decode("latin-1"), *(np.broadcast_to(np.int64(x), size) for x in whole), f"{layer.way}>compressed")


def find_secrets(text: str | None) -> tuple[list[tuple[str, int, int, str]], int]:
    """``(kind, start, end, layers)`` of all secrets by start, kind and end, and the number of streams left unread.

    ``layers`` names what was unwrapped, outermost first, and is empty for a
    secret in plain sight.  Places count code points; the end is exclusive.
    """
    found, seen, unread, room = {}, set(), 0, MOST_UNPACKED
    waiting = [_Layer(text or "", range(len(text or "")), range(1, len(text or "") + 1), "")]
    while waiting:
        layer = waiting.pop()
        for kind, start, end in _matches(layer.text):
            found.setdefault((int(layer.starts[start]), KINDS.index(kind), int(layer.ends[end - 1])), layer.way[1:])
        inner = [*_unescaped(layer), *_from_base64(layer)]
        for stream in _unpacked(layer, room):
            if stream is None:
                unread += 1
            else:
                room -= len(stream.text)
                inner.append(stream)
        for new in inner:
            mark = int(new.starts[0]), int(new.ends[-1]), hashlib.blake2b(new.text.encode("utf-8", "replace"), digest_size=16).digest()
            if mark not in seen:
                seen.add(mark)
                waiting.append(new)
    return [(KINDS[kind], start, end, way) for (start, kind, end), way in sorted(found.items())], unread


def _scan(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        secrets, unread = find_secrets(text.as_py())
        rows.append({"secrets": [dict(zip(("kind", "start", "end", "layers"), s, strict=True)) for s in secrets], "n_unread": unread})
    place = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layers", pa.string())]
    return pa.array(rows, pa.struct([("secrets", pa.list_(pa.struct(place))), ("n_unread", pa.int64())]))


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, the list of :func:`find_secrets` for the whole ``text``, and ``n_unread``.

    Null and empty texts have none; repeated rows get equal lists.  Columns of
    ``docs`` with these two names are replaced.
    """
    kept = docs.drop("secrets", "n_unread")
    return kept.select("*", F.arrow_udf(_scan, _RESULT)("text").alias("_scan")).select(*[kept[c] for c in kept.columns], "_scan.secrets", "_scan.n_unread")


def without_secrets(scanned: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace each secret of ``text``, with the encoding around it, by ``mark``; overlapping ones get one mark."""
    kind = "struct<text:string,at:long>"
    cut = F.aggregate(
        "secrets", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")).cast(kind),
        lambda done, s: F.when(s["start"] < done["at"], F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at")))
        .otherwise(F.struct(F.concat(done["text"], F.substring("text", done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int")),
                                     F.lit(mark)).alias("text"), s["end"].alias("at"))).cast(kind),
        lambda done: F.concat(done["text"], F.substring("text", done["at"].cast("int") + 1, F.length("text"))))
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, cut).otherwise(F.col("text")))
