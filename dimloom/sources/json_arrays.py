"""Splitting files that each hold one top-level JSON array into one row per element.

A single array is not splittable, so each file is one task. The decoder reads
the (optionally gzip-compressed) bytes incrementally and cuts out each
element's original text with the standard ``json`` module, so memory stays
bounded by one element, not one file, and the element text keeps its numbers
and non-ASCII characters exactly. A file that is not one complete array is
rejected whole: its element rows are dropped by the status row that follows
them.
"""

from __future__ import annotations

import gzip
import io
import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The decoder runs in Python workers; ship this module's code with the task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_SCHEMA = "file_path string, element_index bigint, payload string, status string"
_CHUNK = 1 << 20
_WS = " \t\r\n"


class NotOneArray(ValueError):
    pass


def _text_stream(data: bytes) -> io.TextIOBase:
    raw = io.BytesIO(data)
    if data[:2] == b"\x1f\x8b":
        raw = gzip.GzipFile(fileobj=raw)
    return io.TextIOWrapper(raw, encoding="utf-8")


def iter_array_elements(stream: io.TextIOBase) -> Iterator[str]:
    """Yield the text of each element of one top-level JSON array read from ``stream``.

    Raises ``NotOneArray`` when the content is not exactly one array
    (truncated, an object, trailing data).
    """
    decoder = json.JSONDecoder()
    buf, pos, eof = "", 0, False

    def fill() -> bool:
        nonlocal buf, pos, eof
        if eof:
            return False
        chunk = stream.read(_CHUNK)
        if not chunk:
            eof = True
            return False
        buf = buf[pos:] + chunk
        pos = 0
        return True

    def skip_ws() -> None:
        nonlocal pos
        while True:
            while pos < len(buf) and buf[pos] in _WS:
                pos += 1
            if pos < len(buf) or not fill():
                return

    skip_ws()
    if pos >= len(buf) or buf[pos] != "[":
        raise NotOneArray("not an array")
    pos += 1
    skip_ws()
    if pos < len(buf) and buf[pos] == "]":
        pos += 1
    else:
        while True:
            skip_ws()
            while True:
                try:
                    _, end = decoder.raw_decode(buf, pos)
                    if end == len(buf) and not eof and fill():
                        continue
                    break
                except json.JSONDecodeError:
                    if not fill():
                        raise NotOneArray("truncated or invalid element")
            yield buf[pos:end]
            pos = end
            skip_ws()
            if pos >= len(buf):
                raise NotOneArray("truncated array")
            if buf[pos] == ",":
                pos += 1
                continue
            if buf[pos] == "]":
                pos += 1
                break
            raise NotOneArray("unexpected character")
    skip_ws()
    if pos < len(buf):
        raise NotOneArray("data after the array")


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows: list[tuple] = []
            status = "ok"
            try:
                for i, text in enumerate(iter_array_elements(_text_stream(bytes(content)))):
                    rows.append((path, i, text, None))
                    if len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=["file_path", "element_index", "payload", "status"])
                        rows = []
            except (NotOneArray, UnicodeDecodeError, EOFError, OSError) as err:
                status = f"rejected: {err}"
            rows.append((path, -1, None, status))
            yield pd.DataFrame(rows, columns=["file_path", "element_index", "payload", "status"])


def split_json_arrays(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(element rows of valid files, rejected files with a reason).

    ``files`` has ``path`` and ``content`` (binary), as the ``binaryFile``
    source gives them. Element rows: file_path, element_index (from 0), payload.
    """
    split = files.select("path", "content").mapInPandas(_split_batches, SPLIT_SCHEMA)
    status = split.where(F.col("element_index") == -1).select("file_path", "status")
    elements = split.where(F.col("element_index") >= 0).join(status.where(F.col("status") == "ok"), "file_path", "left_semi")
    rejected = status.where(F.col("status") != "ok").select("file_path", F.regexp_replace("status", "^rejected: ", "").alias("reason"))
    return elements.select("file_path", "element_index", "payload"), rejected
