"""Secrets in texts: a keyword automaton finds where to look, expressions and checksums decide.

One Aho-Corasick pass over the lower-cased text finds every place where a secret's
fixed part stands. The expression of that kind is then tried at that place only.
Tokens that carry a checksum must pass it. Long hexadecimal runs have no fixed part
and are searched for directly.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.sources.tables import read_table

Span = tuple[int, int, int]  # start, kind's place in KINDS, end

#: In the order in which kinds of the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = 3

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_GITHUB = re.compile(r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_NPM = re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

_KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), 0),
    "akia": 1,
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), 3),
    "npm_": 4,
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(secret: str) -> str:
    """The six last characters of such a token: the CRC-32 of the rest in base 62."""
    value, out = zlib.crc32(secret.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


def _accepted(kind: int, match: re.Match) -> bool:
    if kind == 0:
        return len(match[2]) >= 6
    if kind == 1:
        return len(match[0]) >= 20
    return checksum(match[1]) == match[2]


_EXPRESSIONS = {0: _ASSIGN, 1: _ACCESS, 3: _GITHUB, 4: _NPM}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """All secrets of a text in order; matches of one kind are leftmost and do not overlap."""
    lower = text.lower()
    if len(lower) != len(text):  # some letters grow in lower case, which would move the places
        lower = re.sub("[A-Z]+", lambda letters: letters[0].lower(), text)
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    free = dict.fromkeys(_EXPRESSIONS, 0)
    for start, kind in sorted((end - size + 1, kind) for end, (size, kind) in automaton.iter(lower)):
        if start >= free[kind] and (match := _EXPRESSIONS[kind].match(text, start)):
            free[kind] = match.end()
            if _accepted(kind, match):
                found.append((start, kind, match.end()))
    return sorted(found)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of each text, as counts by kind and as spans.

    ``spans`` lists ``kind:start:end`` in characters, end exclusive, by start;
    ``base_sha256`` is the digest of the same list without the kinds that need a
    checksum. A null text counts as empty. One row per row of ``docs``, repeated
    rows and null keys included; other columns are ignored. An empty table gives an
    empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in batches:
            found = [find_secrets(t.as_py() or "", automaton) for t in batch.column("text")]
            base = [[span for span in spans if span[1] < BASE_KINDS] for spans in found]
            counts = [pa.array([sum(k == kind for _, k, _ in spans) for spans in base], pa.int64()) for kind in range(3)]
            digests = pa.array([hashlib.sha256(written(spans).encode()).hexdigest() for spans in base], pa.string())
            yield pa.record_batch(
                [batch.column("id"), *counts, digests, pa.array([written(spans) for spans in found], pa.string())],
                ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    schema = "id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", key)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return scan_secrets(read_table(spark, root, "documents"))
