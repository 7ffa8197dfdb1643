"""Find credentials in documents: fixed patterns, and literals assigned to sensitive names.

Texts are lexed into (name, value) pairs as source code and configuration write
them: ``name = "value"``, ``"name": "value"``, ``NAME=value``, ``name => value``.
A value that is itself a name stands for that name's literal, defined before or
after, so a secret keeps its score through constants. A literal is reported when
the name it ends up in is sensitive and the literal looks random. A private key
in its armour of BEGIN and END lines is a literal that needs no name.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimloom.llm.text_arrays import batch_of
from dimloom.sources.tables import scan_table

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN_VALUE_CHARS = 6
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
ACCESS_CHARS = 20
HEX = re.compile(rb"[0-9a-f]+")
HEX_CHARS = 24
_HEX_MAP = bytes(ord("x") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))

# A quoted value ends at the first quote that isn't escaped, or, if there is none on its line, at the first quote.
PAIR = re.compile(
    rb"""(?<![\w.$-])["']?([A-Za-z_][\w.-]*+)["']?[ \t]*(?::=|=>|=|:)(?![=:/])[ \t]*"""
    rb"""(?:"((?:[^"\\\n]++|\\[^\n])++|[^"\n]++)"|'((?:[^'\\\n]++|\\[^\n])++|[^'\n]++)'|([^\s"',;(){}\[\]]+))""",
)
KEY_EDGE = re.compile(rb"-----(BEGIN|END) (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----")
# Parts of names that mark what they hold as secret, and how strongly.
SENSITIVE = {
    "password": 3.0, "passwd": 3.0, "pwd": 3.0, "passphrase": 3.0, "secret": 3.0, "credential": 3.0, "credentials": 3.0,
    "apikey": 3.0, "token": 2.5, "auth": 2.0, "authorization": 2.0, "private": 1.5, "access": 1.0, "api": 1.0, "key": 1.5,
    "signing": 1.5, "client": 0.5, "salt": 1.5, "dsn": 1.5, "webhook": 1.0,
}
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
LITERAL_CHARS = 8
SCORE = 5.0
#: Names at least this sensitive may hold a passphrase: a quoted value of several words.
PASSPHRASE_NAME = 3.0

FOUND = {
    "doc_id": pa.int64(), "n_assign": pa.int64(), "n_access": pa.int64(), "n_hex": pa.int64(), "n_literal": pa.int64(),
    "base_sha256": pa.string(), "spans": pa.string(),
}
FOUND_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, n_literal long, base_sha256 string, spans string"

Span = tuple[int, int, int]  # start, index of the kind, end


def _runs(text: bytes) -> Iterator[tuple[int, int]]:
    """Runs of hex digits that are long enough; most texts have none, which one search tells."""
    mapped = text.translate(_HEX_MAP)
    at = mapped.find(b"x" * HEX_CHARS)
    while at >= 0:
        end = HEX.match(text, at).end()
        yield at, end
        at = mapped.find(b"x" * HEX_CHARS, end)


def _assignments(text: bytes) -> Iterator[tuple[int, int]]:
    lowered = text.lower()
    if b"=" in text or b":" in text:
        if any(name in lowered for name in ASSIGN_NAMES):
            for m in ASSIGN.finditer(text):
                if len(m[2]) >= ASSIGN_VALUE_CHARS:
                    yield m.span()


def base_spans(text: bytes) -> list[Span]:
    """Matches of the fixed patterns, by byte."""
    found = [(a, 0, b) for a, b in _assignments(text)]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_CHARS]
    return sorted(found + [(a, 2, b) for a, b in _runs(text)])


def name_weight(name: str) -> float:
    """How sensitive a name is, by the words it is made of."""
    return sum(SENSITIVE.get(part.lower(), 0.0) for part in NAME_PART.findall(name))


def literal_weight(value: bytes) -> float:
    """How random a literal looks: bits per character, and the kinds of characters it mixes."""
    if len(value) < LITERAL_CHARS:
        return 0.0
    shares = [n / len(value) for n in Counter(value).values()]
    kinds = sum(bool(re.search(p, value)) for p in (rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[^A-Za-z0-9]"))
    return -sum(p * math.log2(p) for p in shares) / 2 + (kinds - 1) * 0.75


def _pairs(text: bytes, start: int, end: int) -> Iterator[re.Match]:
    """Names with their values; a quoted value with spaces is a text that may hold further pairs."""
    for m in PAIR.finditer(text, start, end):
        yield m
        quoted = 2 if m[2] is not None else 3
        if b" " in (m[quoted] or b""):
            yield from _pairs(text, *m.span(quoted))


def private_keys(text: bytes) -> Iterator[tuple[int, int]]:
    """Private keys from their BEGIN to their END line, also where a string holds them in one line."""
    begin = None
    for m in KEY_EDGE.finditer(text) if b"PRIVATE KEY" in text else ():
        if m[1] == b"BEGIN":
            begin = m.start()
        elif begin is not None:
            yield begin, m.end()
            begin = None


def assigned_literals(text: bytes) -> list[Span]:
    """Private keys, and literals whose own or inherited name is sensitive enough for how random they look, by byte."""
    found = {(a, 3, b) for a, b in private_keys(text)}
    if b"=" not in text and b":" not in text:
        return sorted(found)
    pairs = []
    for m in _pairs(text, 0, len(text)):
        group = next(g for g in (2, 3, 4) if m[g] is not None)
        reference = m[group].decode(errors="replace").removeprefix("$") if group == 4 else None
        pairs.append((m[1].decode(errors="replace"), reference, m.span(group)))
    # From the end backwards, so that each name ends up with its first definition, through constants defined after it.
    ahead: dict[str, tuple[int, int]] = {}
    for name, reference, span in reversed(pairs):
        ahead[name] = ahead.get(reference, span)
    literals: dict[str, tuple[int, int]] = {}
    randomness: dict[tuple[int, int], float] = {}
    for place, (name, reference, own) in enumerate(pairs):
        span = literals.get(reference) or ahead.get(reference, own)
        literals[name] = span
        weight = name_weight(name)
        if weight < 2:
            continue
        if b" " in text[slice(*span)]:
            holds_pairs = place + 1 < len(pairs) and pairs[place + 1][2][0] < own[1]
            if weight < PASSPHRASE_NAME or holds_pairs:
                continue
        if span not in randomness:
            randomness[span] = literal_weight(text[slice(*span)])
        if randomness[span] >= max(2, SCORE - weight):
            found.add((span[0], 3, span[1]))
    return sorted(found)


def _inside(span: Span, others: list[Span]) -> bool:
    """Whether ``others``, sorted by start, cover all of ``span`` together."""
    reached = span[0]
    for start, _, end in others:
        if start > reached:
            break
        reached = max(reached, end)
    return reached >= span[2]


def find_secrets(text: bytes) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and those together with the assigned literals that reach beyond them, by byte."""
    base = base_spans(text)
    more = [s for s in assigned_literals(text) if not _inside(s, base)]
    return base, sorted(base + more)


def listed(text: bytes, spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined, counted in code points."""
    if not spans:
        return ""
    if text.isascii():
        return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
    points = np.append(0, np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))
    return ",".join(f"{KINDS[k]}:{points[a]}:{points[b]}" for a, k, b in spans)


def scan_documents(documents: DataFrame) -> DataFrame:
    """Counts and spans of secrets in every whole text of ``documents`` (doc_id, text).

    Null and empty texts have none. Each row is scanned alone, so repeated rows
    repeat their result; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.large_binary()):
                text = text.as_py() or b""
                base, spans = find_secrets(text)
                kinds = Counter(k for _, k, _ in spans)
                rows.append((*(kinds[k] for k in range(4)), hashlib.sha256(listed(text, base).encode()).hexdigest(), listed(text, spans)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield batch_of(FOUND, {"doc_id": batch.column(0)} | dict(zip(list(FOUND)[1:], map(list, columns), strict=True)))

    return documents.select("doc_id", "text").mapInArrow(scan, FOUND_SCHEMA)


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; ``n_chars``, where there is one, is counted again.

    Null and empty texts stay as they are, and every row is kept.
    """
    schema = documents.schema
    at, counted = schema.fieldNames().index("text"), "n_chars" in schema.fieldNames()

    def hide(text: bytes) -> str:
        parts, done = [], 0
        for start, _, end in find_secrets(text)[1]:
            if start >= done:
                parts += [text[done:start], mark.encode()]
            done = max(done, end)
        return b"".join([*parts, text[done:]]).decode()

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else hide(t) for t in batch.column(at).cast(pa.large_binary()).to_pylist()]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, type=batch.schema.field(at).type))
            if counted:
                k = schema.fieldNames().index("n_chars")
                lengths = pa.array([None if t is None else len(t) for t in texts], type=batch.schema.field(k).type)
                batch = batch.set_column(k, batch.schema.field(k), lengths)
            yield batch

    return documents.mapInArrow(rewrite, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """``scan_documents`` over the whole documents table."""
    return scan_documents(scan_table(spark, folder, "documents"))
