"""Credentials in the versions of a body of files, found once for each content and rule.

A version's text is known by its SHA-256. A ledger, a folder of Parquet files, records which
rules were run over which contents and what they found. A scan reads the ledger, runs only
the rules that a content has not seen yet, adds a portion to the ledger, and joins all
findings back to the versions that hold the content. A changed rule has a new version, so
only that rule runs again.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import possibly_among
from tidewater.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Rule:
    """A kind of credential: leftmost matches of ``pattern`` that don't overlap, ``group`` of ``least`` characters or more."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: str = field(init=False)

    def __post_init__(self) -> None:
        digest = hashlib.sha256(repr((self.pattern, self.least, self.group)).encode()).hexdigest()
        object.__setattr__(self, "version", f"{self.kind}@{digest[:16]}")


#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings; then keys with a form of their own.
RULES = (
    Rule(
        "assign",
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        least=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", least=1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}", least=1),
    Rule("url_password", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,64}:([^\s:/@]+)@", least=3, group=1),
)
BASE_KINDS = ("assign", "access", "hex")

_SPAN = pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_LEDGER = "blob string, scanned array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"


def _scanned(text: Column, wanted: Column, rules: Sequence[Rule]) -> Column:
    """What those of ``rules`` find whose versions are in ``wanted``; places count in code points."""
    known = {rule.version: (re.compile(rule.pattern), rule.group, rule.least) for rule in rules}

    def spans(text: str, versions: list[str]) -> Iterator[dict]:
        for version in versions:
            pattern, group, least = known[version]
            for match in pattern.finditer(text):
                if match.end(group) - match.start(group) >= least:
                    yield {"rule": version, "start": match.start(), "end": match.end()}

    @F.arrow_udf("array<struct<rule: string, start: bigint, end: bigint>>")
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, versions in batches:
            found = [list(spans(*row)) for row in zip(texts.to_pylist(), versions.to_pylist(), strict=True)]
            yield pa.array(found, pa.list_(_SPAN))

    return scan(text, wanted)


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All portions of the ledger; a folder without any, which the first scan fills, gives none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    exists = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(_LEDGER).parquet(folder) if exists else spark.createDataFrame([], _LEDGER)


def find_secrets(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``versions`` with ``secrets``: the credentials in each text.

    ``versions`` has ``text`` and whatever tells a version from others (path, revision, id);
    these columns stay, ``text`` doesn't. Each secret has ``kind``, ``start`` and ``end`` (in
    code points, end exclusive), in order of start, then of ``rules``. ``blob`` is the
    SHA-256 of the text. Columns of these two names are replaced. A null text counts as
    empty. Every version is returned, repeated rows too.

    ``ledger`` is a folder on shared storage, empty or absent at first. Runs over the same
    ledger must follow one another.
    """
    spark = versions.sparkSession
    current = F.array(*(F.lit(rule.version) for rule in rules))
    text = F.coalesce("text", F.lit(""))
    addressed = versions.drop("blob", "secrets").select("*", F.sha2(text, 256).alias("blob"))
    seen = _ledger(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("scanned"))
    missing = F.array_except(current, F.coalesce("scanned", F.array().cast("array<string>")))
    contents = addressed.select("blob", text.alias("text"))
    if not seen.isEmpty():
        # Contents in the ledger are told from their addresses; only the texts of others are dealt out.
        unseen = addressed.select("blob").distinct().join(seen, "blob", "left").where(F.size(missing) > 0)
        contents = contents.where(possibly_among(F.col("blob"), unseen.select("blob")))
    unscanned = (
        contents.groupBy("blob")
        .agg(F.first("text").alias("text"))
        .join(seen, "blob", "left")
        .select("blob", "text", missing.alias("scanned"))
        .where(F.size("scanned") > 0)
    )
    found = unscanned.select("blob", "scanned", _scanned(F.col("text"), F.col("scanned"), rules).alias("findings"))
    found.write.mode("append").parquet(ledger)

    place = F.array_position(current, F.col("finding.rule"))
    kind = F.substring_index("finding.rule", "@", 1)
    secrets = (
        _ledger(spark, ledger)
        .where(F.size("findings") > 0)
        .select("blob", F.explode("findings").alias("finding"))
        .where(place > 0)
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("finding.start", place.alias("place"), "finding.end", kind.alias("kind")))).alias("found"))
    )
    ordered = F.transform("found", lambda f: F.struct(f.kind.alias("kind"), f.start.alias("start"), f.end.alias("end")))
    empty = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    return addressed.drop("text").join(secrets, "blob", "left").select(
        *(F.col(f"`{name}`") for name in addressed.columns if name != "text"), F.coalesce(ordered, empty).alias("secrets")
    )


def secret_report(found: DataFrame) -> DataFrame:
    """One row per document of :func:`find_secrets`: counts of the base kinds, their digest, and all places.

    ``spans`` lists ``kind:start:end`` of every secret, joined by commas; ``base_sha256`` is
    the digest of that list for the base kinds alone.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``, with a ledger of their own under the session's checkpoint folder."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return secret_report(find_secrets(documents, f"{ensure_checkpoint_dir(spark)}/secrets-{uuid.uuid4()}"))
