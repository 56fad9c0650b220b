"""Find secrets in whole texts, weak ones only beside the other parts of the same credential.

Strong patterns (assignments to secret names, cloud access ids, long hex strings) are reported
wherever they stand. A credential may also be spread over parts that are harmless alone: an
identifier, a random-looking string and an endpoint. Each part's scope is the text within ``SCOPE``
characters around it, in the same document. An interval join of the scopes, by binary search over
sorted starts, links the parts; a weak secret is reported only if an identifier lies in its scope,
an identifier only with a secret, and an endpoint only with a secret that has an identifier.

Defined results: a null or empty text has no spans; repeated rows are scanned each.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.session import ship_library

SCOPE = 200  # characters between linked parts
MASK = "[SECRET]"

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_NAMES = ("passw", "secret", "token", "api")  # one of them is in every such match
ACCESS_ID = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS_ID = 6, 20

IDENTIFIER = re.compile(r"""(?:user(?:_?name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9._@+-]{3,})""", re.ASCII | re.IGNORECASE)
IDENTIFIER_NAMES = ("user", "login", "account", "client", "key")
ENDPOINT = re.compile(r"""(?:https?|wss?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[^\s"'<>]+""", re.ASCII)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_-])", re.ASCII)

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "id", "endpoint")


class Span(NamedTuple):
    start: int
    end: int
    kind: int  # place in KINDS
    value: int  # start of the part to hide


def strong_spans(text: str, lowered: str) -> list[Span]:
    found = []
    if any(name in lowered for name in ASSIGNED_NAMES):
        found += [Span(m.start(), m.end(), 0, m.start(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [Span(m.start(), m.end(), 1, m.start()) for m in ACCESS_ID.finditer(text) if m.end() - m.start() >= MIN_ACCESS_ID]
    return found + [Span(m.start(), m.end(), 2, m.start()) for m in HEX.finditer(text)]


def looks_random(value: str) -> bool:
    """Letters of both cases and digits, changing kind often, as words and numbers do not."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in value]
    return {"d", "u", "l"} <= set(kinds) and sum(a != b for a, b in zip(kinds, kinds[1:])) >= len(value) // 4


def in_scope(parts: list[Span], others: list[Span], scope: int) -> np.ndarray:
    """For each part, whether another lies within ``scope`` characters of it without covering it."""
    if not parts or not others:
        return np.zeros(len(parts), dtype=bool)
    others = sorted(others)
    starts, ends = np.array([x.start for x in others]), np.maximum.accumulate([x.end for x in others])
    a, b = np.array([x.start for x in parts]), np.array([x.end for x in parts])
    before = np.searchsorted(starts, a, side="left")  # those that start earlier; their last end decides
    near_before = (before > 0) & (ends[before - 1] >= a - scope)
    after = np.searchsorted(starts, b, side="left")
    near_after = (after < len(starts)) & (starts[np.minimum(after, len(starts) - 1)] <= b + scope)
    return near_before | near_after


def find_secrets(text: str | None, scope: int = SCOPE) -> list[Span]:
    """All reported spans by start, then kind."""
    if not text:
        return []
    lowered = text.lower()
    strong = strong_spans(text, lowered)
    identifiers = [Span(m.start(), m.end(), 4, m.start(1)) for m in IDENTIFIER.finditer(text)] if any(n in lowered for n in IDENTIFIER_NAMES) else []
    holders = identifiers + [s for s in strong if s.kind == 1]
    if not holders:
        return sorted(strong, key=lambda s: (s.start, s.kind))
    endpoints = [Span(m.start(), m.end(), 5, m.start()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    taken = np.zeros(len(text) + 1, dtype=bool)
    for s in strong + holders + endpoints:
        taken[s.start : s.end] = True
    weak = [Span(m.start(), m.end(), 3, m.start()) for m in RANDOM.finditer(text) if not taken[m.start() : m.end()].any() and looks_random(m.group())]
    weak = [s for s, near in zip(weak, in_scope(weak, holders, scope)) if near]
    secrets = weak + [s for s in strong if s.kind != 1]
    linked = [s for s, near in zip(identifiers, in_scope(identifiers, secrets, scope)) if near]
    complete = [s for s, near in zip(secrets, in_scope(secrets, holders, scope)) if near]
    linked += [s for s, near in zip(endpoints, in_scope(endpoints, complete, scope)) if near]
    return sorted(strong + weak + linked, key=lambda s: (s.start, s.kind))


def hide(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with the secret part of strong and weak spans replaced by ``MASK``."""
    out, at = [], 0
    for start, end in sorted((s.value, s.end) for s in spans if s.kind < 4):
        if end > at:
            if start >= at:
                out += [text[at:start], MASK]
            at = end
    return "".join([*out, text[at:]]) if out else text


def _per_text(text: str, schema, make: Callable[[str | None], dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sets the column named ``text`` to what ``make`` returns for each text, one text at a time."""

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array([make(x.as_py()) for x in batch.column(at)], schema))

    return run


def secret_report(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: counts of strong spans, their digest, and all spans as kind:start:end."""
    ship_library(docs.sparkSession)
    written = lambda spans: ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)

    def report(text):
        spans = find_secrets(text, scope)
        base = [s for s in spans if s.kind < len(BASE_KINDS)]
        counts = {f"n_{kind}": sum(s.kind == k for s in base) for k, kind in enumerate(BASE_KINDS)}
        return counts | {"base": written(base), "spans": written(spans)}

    fields = [(f"n_{kind}", pa.int64()) for kind in BASE_KINDS] + [("base", pa.string()), ("spans", pa.string())]
    schema = "doc_id long, text struct<n_assign: long, n_access: long, n_hex: long, base: string, spans: string>"
    found = docs.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(_per_text("text", pa.struct(fields), report), schema)
    return found.select("doc_id", "text.n_assign", "text.n_access", "text.n_hex", F.sha2("text.base", 256).alias("base_sha256"), "text.spans")


def hide_secrets(docs: DataFrame, text: str = "text", length: str | None = "n_chars", scope: int = SCOPE) -> DataFrame:
    """``docs`` with secrets masked in the texts; ``length``, if such a column exists, is kept true."""
    ship_library(docs.sparkSession)
    hidden = docs.mapInArrow(_per_text(text, pa.string(), lambda t: hide(t, find_secrets(t, scope))), docs.schema)
    if length in docs.columns:
        hidden = hidden.withColumn(length, F.when(F.col(text).isNotNull(), F.char_length(text)).otherwise(F.col(length)).cast(docs.schema[length].dataType))
    return hidden
