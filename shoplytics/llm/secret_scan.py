"""Credentials in texts: fixed patterns, and strings that one owner alone has.

Besides assignments, access keys and long hex strings, a text is searched for
other strings that look random.  All of them are grouped over the whole table by
hash.  A string that very many owners have is an example that people copy; any
other may be live.  Of the random strings only those are reported, as ``owned``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import log
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.llm.rows import free_name, row_key, saved

KINDS = ["assign", "access", "hex", "owned"]
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
# Per cent of letters in European prose, and how often a small letter (a), a
# capital (A) or a digit (0) follows another in words, names and numbers.
_LETTERS = {"e": 15.2, "a": 8.4, "n": 7.9, "t": 7.2, "i": 7.2, "s": 7.0, "r": 6.7, "o": 6.0, "d": 4.3, "l": 4.6, "u": 4.4, "c": 3.2, "m": 2.8,
            "h": 3.4, "p": 2.3, "g": 1.9, "f": 1.5, "b": 1.4, "v": 1.2, "w": 1.1, "y": 0.9, "k": 0.8, "q": 0.7, "z": 0.6, "j": 0.3, "x": 0.3}
_FOLLOWS = {"a": {"a": 0.89, "A": 0.1, "0": 0.01}, "A": {"a": 0.6, "A": 0.39, "0": 0.01}, "0": {"a": 0.02, "A": 0.02, "0": 0.96},
            "": {"a": 1.0, "A": 1.0, "0": 1.0}}
# A random letter or digit is worth about 3.6 nats (one of 36).
_USUAL, _RANDOM_FROM = 3.6, 8.0


def _class(c: str) -> str:
    return "0" if c.isdigit() else "a" if c.islower() else "A"


_EXCESS = {(before, c): -log(_FOLLOWS[before][_class(c)]) - log(0.1 if c.isdigit() else _LETTERS[c.lower()] / 100) - _USUAL
           for before in _FOLLOWS for c in ascii_letters + digits}


def looks_random(run: str) -> bool:
    """Whether some stretch of ``run`` is much less likely as words, names and
    numbers than as random letters and digits.  Words beside it do not hide it."""
    total, before = 0.0, ""
    for c in run:
        if c in "+/_-=":
            before = ""
            continue
        total = max(total, 0.0) + _EXCESS[before, c]
        if total >= _RANDOM_FROM:
            return True
        before = _class(c)
    return False


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and secret value of each candidate, by start, then in the order of ``KINDS``."""
    found = [("assign", *m.span(), m[2].rstrip(".")) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    # What stands beside one of these in the same run is judged without it.
    pieces, at = [], 0
    for _, start, end, _ in sorted(found, key=lambda s: s[1]):
        pieces += [text[at:start], " " * (end - max(start, at))]
        at = max(at, end)
    rest = "".join([*pieces, text[at:]])
    found += [("owned", *m.span(), m[0]) for m in RUN.finditer(rest) if looks_random(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, identifier: str = "doc_id", text: str = "text", owner: str = "source", example_owners: int = 100) -> DataFrame:
    """For each row of ``docs``: ``row_key`` (id and text, hashed), the identifier
    and ``secrets``, an array of ``kind``, ``start`` and ``end`` in code points and
    ``copied``, by start, then in the order of ``KINDS``.

    ``copied`` marks a value that at least ``example_owners`` owners have, however
    many documents of each.  A null text has no secrets.  Rows without
    an owner count as one more owner."""
    schema = T.StructType([T.StructField("row_key", T.LongType()), T.StructField("owner", T.StringType()),
                           T.StructField("name", docs.schema[identifier].dataType)])
    out = T.StructType([*schema.fields, T.StructField("found", T.ArrayType(T.StructType.fromDDL("kind string, start int, end int, digest binary")))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b, "digest": sha256(v.encode()).digest()} for k, a, b, v in find_spans(value.as_py() or "")]
                     for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in schema.names], pa.array(found, spans)], out.names)

    rows = docs.select(row_key(identifier, text).alias("row_key"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.col(identifier).alias("name"), F.col(text).alias("text"))
    scanned = saved(rows.mapInArrow(run, out), "secret-spans")

    # Counted by value and owner first, so that no task gets all copies of a value.
    seen = scanned.select("row_key", "owner", F.explode("found.digest").alias("digest"))
    copied = seen.groupBy("digest", "owner").count().groupBy("digest").count().where(F.col("count") >= example_owners).select("digest")
    marks = seen.join(copied, "digest").groupBy("row_key").agg(F.collect_set("digest").alias("copied"))

    def marked(s: F.Column) -> F.Column:
        is_copied = F.coalesce(F.array_contains("copied", s["digest"]), F.lit(False))
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), is_copied.alias("copied"))

    secrets = F.filter(F.transform("found", marked), lambda s: (s["kind"] != "owned") | ~s["copied"])
    return scanned.join(marks, "row_key", "left").select("row_key", F.col("name").alias(identifier), secrets.alias("secrets"))


def redact(docs: DataFrame, mask: str = "[secret]", identifier: str = "doc_id", text: str = "text", owner: str = "source",
           keep_examples_of: int | None = None) -> DataFrame:
    """``docs`` with each secret in the text column replaced by ``mask``; spans that
    overlap give one.  With ``keep_examples_of``, values that at least so many
    owners have stay, as examples that people copy."""
    found = find_secrets(docs, identifier, text, owner, *([keep_examples_of] if keep_examples_of else []))
    if keep_examples_of:
        found = found.withColumn("secrets", F.filter("secrets", lambda s: ~s["copied"]))
    key, spans = free_name(docs, "row_key"), free_name(docs, "secrets")
    found = found.where(F.size("secrets") > 0).dropDuplicates(["row_key"]).select(F.col("row_key").alias(key), F.col("secrets").alias(spans))
    rows = docs.withColumn(key, row_key(identifier, text)).join(found, key, "left")

    # Walks the spans in order and keeps the text between them.
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: F.Column, s: F.Column) -> F.Column:
        between = F.substring(F.col(text), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when((s["start"] >= state["at"]), F.lit(mask)).otherwise(F.lit(""))
        return F.struct(F.concat(state["done"], between, mark).alias("done"), F.greatest(state["at"], s["end"]).alias("at"))

    clean = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(F.col(text), s["at"] + 1, F.length(text))))
    return rows.withColumn(text, F.when(F.col(spans).isNotNull(), clean).otherwise(F.col(text))).select(docs.columns)
