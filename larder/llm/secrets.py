"""Secret scans that link the parts of a credential.

Some strings are secrets by their form alone.  Others are weak evidence: a bare key identifier, a
long random-looking string, a service address.  An interval join brings together weak parts that
lie within one scope (so many characters of a text), and reports them only where they complement
each other: a random string beside an access identifier or a service address.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import staged, text_slices
from larder.tables import load

#: Characters between the parts of one credential.
SCOPE = 200
#: Kinds that count by themselves, in the order of spans that start together.
STRONG = ("assign", "access", "hex")
#: Weak kinds: identifier of a key or account, service address, random-looking string.
WEAK = ("identifier", "endpoint", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_IDENTIFIER = re.compile(r"""(?<![A-Za-z0-9])(?:A[A-Z]IA[A-Z0-9]{12,}|(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,})""", re.A)
_ENDPOINT = re.compile(r"(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]{4,}", re.A)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])")


def _mixed_kinds(text: str) -> bool:
    """Whether a string has digits, capitals and small letters, as random keys do."""
    return bool(re.search("[0-9]", text) and re.search("[A-Z]", text) and re.search("[a-z]", text))


def parts(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every strong and weak part of a text, in characters."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    weak = [("random", *m.span()) for m in _RANDOM.finditer(text) if _mixed_kinds(m[0])]
    if weak:
        # An identifier or address is of use only beside a random string.
        found += weak
        found += [("identifier", *m.span()) for m in _IDENTIFIER.finditer(text)]
        if "://" in text:
            found += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    return found


def _scan(batches):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch, texts in text_slices(batches):
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in parts(t.decode())] for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "parts"])


def _linked(scanned: DataFrame, scope: int) -> DataFrame:
    """(row, linked): the weak parts of each row that a complementary part lies near."""
    weak = scanned.select("row", F.inline("parts")).where(F.col("kind").isin(*WEAK))
    # Parts meet in blocks of the text: a random string visits all within its scope, another part those that it covers.
    width = max(scope, 1)

    def blocks(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / width), F.floor(end / width))).alias("block")

    secrets = weak.where("kind = 'random'").select(
        "row", F.struct("kind", "start", "end").alias("secret"), blocks(F.col("start") - scope, F.col("end") + scope))
    others = weak.where("kind != 'random'").select(
        "row", F.struct("kind", "start", "end").alias("other"), blocks(F.col("start"), F.col("end")))
    near = (F.col("other.start") - F.col("secret.end") <= scope) & (F.col("secret.start") - F.col("other.end") <= scope)
    apart = (F.col("other.end") <= F.col("secret.start")) | (F.col("other.start") >= F.col("secret.end"))
    return (secrets.join(others, ["row", "block"]).where(near & apart)
            .select("row", F.explode(F.array("secret", "other")).alias("part"))
            .groupBy("row").agg(F.collect_set("part").alias("linked")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: id and ``spans``, an array of (start, kind_order, end, kind).

    Spans are in characters, the end exclusive, sorted by start and then by kind.  Null and empty
    texts have none.  Repeated rows are scanned separately and give equal results.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = staged(rows.mapInArrow(_scan, f"id {rows.schema['id'].dataType.simpleString()}, "
                                            "parts array<struct<kind: string, start: int, end: int>>")
                     .withColumn("row", F.monotonically_increasing_id()), "secret-parts")
    strong = F.filter("parts", lambda p: p["kind"].isin(*STRONG))
    order = F.array(*[F.lit(k) for k in STRONG + WEAK])
    spans = F.array_sort(F.transform(
        F.concat(strong, F.coalesce("linked", F.array().cast("array<struct<kind: string, start: int, end: int>>"))),
        lambda p: F.struct(p["start"].alias("start"), F.array_position(order, p["kind"]).alias("kind_order"),
                           p["end"].alias("end"), p["kind"].alias("kind"))))
    return scanned.join(_linked(scanned, scope), "row", "left").select(F.col("id").alias(id_col), spans.alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``[kind]``; other columns unchanged.

    Overlapping spans become one mark.  Ids must be unique; a row without an id is kept as it is.
    """
    spans = find_secrets(docs, id_col, text_col, scope).where(F.size("spans") > 0).select(
        F.col(id_col).alias("_secret_id"), F.col("spans").alias("_secret_spans"))
    text = F.col(text_col)

    def cut(state, span):
        return F.when(span["start"] < state["at"], F.struct(state["text"].alias("text"), F.greatest(state["at"], span["end"]).alias("at"))).otherwise(
            F.struct(F.concat(state["text"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), span["kind"], F.lit("]")).alias("text"),
                     span["end"].alias("at")))

    cleaned = F.aggregate("_secret_spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), cut,
                          lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return docs.join(spans, F.col(id_col) == F.col("_secret_id"), "left").withColumn(
        text_col, F.when(F.col("_secret_spans").isNull(), text).otherwise(cleaned)).drop("_secret_id", "_secret_spans")


def run_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the strong ones, and all spans as text."""
    found = find_secrets(load(spark, tables_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, STRONG), F.sha2(_written(strong), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
