"""Scans every version of a text for secrets once, and keeps the findings in a ledger.

Texts are addressed by content: versions and copies with the same SHA-256 are
one blob. The ledger, a Parquet folder, holds for each blob which rules in
which version have scanned it and what they found. A scan reads only blobs with
a rule version that is new to them, adds its findings to the ledger, and joins
the ledger back to every row that holds the blob.

A finding is a span in code points, its end exclusive. Each rule takes leftmost
matches that don't overlap; matches with too short a secret are dropped.

Rows: null and empty texts hold no secrets; repeated rows and copies each get
their blob's findings; an empty table gives an empty result; the rows' own
columns are kept, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daily_rollup.llm.storage import documents
from daily_rollup.workspace import fresh_dir


class Rule(NamedTuple):
    kind: str
    version: int
    pattern: str
    #: The group with the secret itself (0: the match), and its least length.
    group: int
    least: int
    #: A looser and faster pattern, found in every text that holds a match.
    hint: str

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.least:
                yield match.span()


#: A private key from its first line to its last. Without a last line, header lines and base64 that follow belong to it;
#: line breaks may be written as escapes.
PEM = (
    r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(?:(?:[^-]|-(?!----BEGIN ))*?-----END \1-----"
    r"|(?:(?:\s|\\[rn])*(?:[A-Za-z-]+: [^\n\\]*|[A-Za-z0-9+/]{24,}={0,2}|[A-Za-z0-9+/]+={1,2}|(?:(?<=\n)|(?<=\\n))[A-Za-z0-9+/]+(?=[ \t\r]*(?:\n|\\[rn]|\Z))))*)"
)

RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6, "(?i)password|passwd|secret|token|api_?key"),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    Rule("hex", 1, r"[0-9a-f]+", 0, 24, "[0-9a-f]{24}"),
    Rule("bearer", 1, r"(?i:bearer)\x20+([A-Za-z0-9._~+/=-]+)", 1, 20, "(?i)bearer"),
    Rule("pem", 2, PEM, 0, 1, "PRIVATE KEY-----"),
)
BASE = ("assign", "access", "hex")

FINDINGS = "array<struct<rule:string,start:bigint,end:bigint>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"
_FINDINGS = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def blob_of(text: str = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``blob, text, rules``: what the rules named in ``rules`` find in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = batch.column("text"), batch.column("rules").to_pylist()
            found: list[list[dict]] = [[] for _ in wanted]
            for rule in rules:
                hinted = pc.fill_null(pc.match_substring_regex(texts, rule.hint), False)
                for i in pc.indices_nonzero(hinted).to_pylist():
                    if rule.key in wanted[i]:
                        found[i] += [{"rule": rule.key, "start": a, "end": b} for a, b in rule.find(texts[i].as_py())]
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("rules"), pa.array(found, _FINDINGS)], names=["blob", "rules", "findings"])

    return blobs.select("blob", "text", "rules").mapInArrow(run, LEDGER)


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scans the texts in ``versions`` that the ledger folder does not know under these rules yet."""
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)  # so that it can be read
    # A blob has a row for each scan that brought new rules.
    seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    blobs = versions.groupBy(blob_of().alias("blob")).agg(F.first("text").alias("text")).join(seen, "blob", "left")
    current = F.array(*[F.lit(rule.key) for rule in rules])
    unseen = blobs.withColumn("rules", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
    scan_blobs(unseen.filter(F.size("rules") > 0), rules).write.mode("append").parquet(ledger)


def scan_history(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, carried: list[str] | None = None) -> DataFrame:
    """Each row of ``versions`` as the struct ``row`` (of the ``carried`` columns, or all), with the ``findings`` of the given rules in its text,
    sorted by start and then in the rules' order: structs of ``start, place`` (of the rule), ``kind, end``."""
    update_ledger(versions, ledger, rules)
    places = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.key, i)])
    kinds = F.create_map(*[F.lit(x) for rule in rules for x in (rule.key, rule.kind)])
    order = F.transform("findings", lambda f: F.struct(f["start"].alias("start"), places[f["rule"]].alias("place"), kinds[f["rule"]].alias("kind"), f["end"].alias("end")))
    known = versions.sparkSession.read.schema(LEDGER).parquet(ledger).filter(F.size("findings") > 0)
    known = known.groupBy("blob").agg(F.flatten(F.collect_list(order)).alias("findings"))
    known = known.select("blob", F.array_sort(F.filter("findings", lambda f: f["kind"].isNotNull())).alias("findings"))
    rows = versions.select(F.struct(*[F.col(f"`{c}`") for c in carried or versions.columns]).alias("row"), blob_of().alias("blob"))
    empty = F.array().cast("array<struct<start:bigint,place:int,kind:string,end:bigint>>")
    return rows.join(known, "blob", "left").select("row", F.coalesce("findings", empty).alias("findings"))


def redacted(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """The text with ``mask`` in place of every stretch that findings, sorted by start, cover."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def add(seen: Column, finding: Column) -> Column:
        plain = F.substring(text, (seen["at"] + 1).cast("int"), F.greatest(finding["start"] - seen["at"], F.lit(0)).cast("int"))
        masked = F.when(finding["start"] >= seen["at"], F.concat(plain, F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.concat(seen["done"], masked).alias("done"), F.greatest(seen["at"], finding["end"]).alias("at"))

    rest = F.aggregate(findings, start, add, lambda seen: F.concat(seen["done"], F.substring(text, (seen["at"] + 1).cast("int"), 2**31 - 1)))
    return F.when(F.size(findings) > 0, rest).otherwise(text)


def redact_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with their secrets masked; ``n_chars``, if there, follows the text. Other columns are unchanged."""
    found = scan_history(docs, ledger, rules)
    text = redacted(F.col("row.text"), F.col("findings"))
    columns = {c: F.col(f"row.`{c}`").alias(c) for c in docs.columns} | {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.size("findings") > 0, F.length(text)).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return found.select(*columns.values())


def _of_kinds(*kinds: str) -> Column:
    return F.filter("findings", lambda f: f["kind"].isin(*kinds))


def _joined(findings: Column) -> Column:
    return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts per kind, all spans, and a checksum of the spans of the three base kinds."""
    found = scan_history(documents(spark, data_dir).select("doc_id", "text"), fresh_dir(spark, "secret-ledger"), carried=["doc_id"])
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    base = _of_kinds(*BASE)
    return found.select("row.doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("findings")).alias("spans"))
