"""Incremental secret scanning that never rescans the same content with the same rule.

Each file version is content-addressed by the SHA-256 of its text, and each rule is versioned by a digest
of its definition. A ledger records which blobs were scanned with which rule versions, and the findings.
A run therefore scans only new content, and rescans existing content only with new or edited rules.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from skyledger.llm.text import document_text
from skyledger.operators.joins import broadcast_if_small
from skyledger.scratch import materialize, workspace
from skyledger.sources.files import FileSystem, escape_glob


class SecretRule(NamedTuple):
    """Each leftmost, non-overlapping match of ``pattern`` is a finding if its ``group`` reaches ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule is edited."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


# Secrets detected by their surrounding context or character set.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The documented formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "prefixed_token",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer +([\w.~+/-]+=*)", 1, 20),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\s\w+/=]*+(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

_FINDINGS = (
    "array<struct<start: bigint, end: bigint, kind: string, rule_version: string>>"
)
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS}"


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per scan of a ``blob``, with the ``rule_versions`` applied and their ``findings``.

    Each row is self-contained, so an interrupted append leaves the ledger incomplete but still valid.
    """
    if not FileSystem(spark, ledger_dir).glob(escape_glob(ledger_dir)):
        return spark.range(0).select(
            inline(lit(None).cast(f"array<struct<{_LEDGER_SCHEMA}>>"))
        )
    return spark.read.schema(_LEDGER_SCHEMA).parquet(escape_glob(ledger_dir))


def scan_versions(
    versions: DataFrame,
    ledger_dir: str,
    keys: Sequence[str] = ("path", "version"),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Incrementally scan ``versions`` (``keys`` and ``text``), update the ledger and return each row's findings.

    Returns the ``keys``, ``blob`` (hex) and ``findings``: (``start``, ``end``, ``kind``) with end-exclusive
    code point offsets, sorted by start and then by the order of ``rules``. Neither the result nor
    the ledger contains secret values. A null text is treated as the empty blob, which has no findings.
    Keys may be null or duplicated; every row gets the findings for its own text.
    """
    spark = versions.sparkSession
    rule_versions = array(*(lit(rule.version) for rule in rules))
    hashed = versions.select(
        struct(*keys).alias("place"),
        unhex(sha2(document_text(), 256)).alias("blob"),
        document_text().alias("text"),
    )
    with workspace(spark) as save:
        locations = materialize(hashed.drop("text"))
        pending = save(
            _find_unscanned_blobs(
                locations, read_ledger(spark, ledger_dir), rule_versions
            )
        )
        if not pending.isEmpty():
            # Including ``place`` in the join key fetches one text per blob, however many paths share it.
            blobs = hashed.join(broadcast_if_small(pending), ["place", "blob"])
            _scan(blobs, rules).write.mode("append").parquet(ledger_dir)

        recorded = read_ledger(spark, ledger_dir).select("blob", inline("findings"))
        ranked = recorded.withColumn(
            "rule_no", array_position(rule_versions, col("rule_version"))
        ).filter("rule_no > 0")
        sorted_findings = sort_array(
            collect_set(struct("start", "rule_no", "end", "kind"))
        )
        findings_by_blob = materialize(
            ranked.groupBy("blob").agg(
                transform(sorted_findings, lambda x: x.dropFields("rule_no")).alias(
                    "findings"
                )
            )
        )
    return locations.join(broadcast_if_small(findings_by_blob), "blob", "left").select(
        "place.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def _find_unscanned_blobs(
    locations: DataFrame, ledger: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return each blob not yet scanned with all ``rule_versions``, with the missing versions and one location."""
    blobs = locations.groupBy("blob").agg(F.min("place").alias("place"))
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_list("rule_versions")).alias("seen")
    )
    missing = array_except(rule_versions, coalesce("seen", array()))
    pending = blobs.join(scanned, "blob", "left").select(
        "place", "blob", missing.alias("rule_versions")
    )
    return pending.filter(size("rule_versions") > 0)


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan ``blobs`` (``blob``, ``text`` and the ``rule_versions`` to apply) and return their ledger rows."""
    all_matches = flatten(array(*map(_matches, rules)))
    matches = blobs.select(
        "blob",
        "rule_versions",
        posexplode_outer(all_matches).alias("match_no", "match"),
    )
    # Spark's regex extraction returns no offsets, so derive end offsets from a running sum of gap and match lengths.
    window = Window.partitionBy("blob", "match.rule_version").orderBy("match_no")
    with_offsets = (
        matches.distinct()
        .repartition("blob")
        .withColumn("end", F.sum("match.advance").over(window))
    )
    finding = struct(
        (col("end") - col("match.length")).alias("start"),
        "end",
        "match.kind",
        "match.rule_version",
    )
    return with_offsets.groupBy("blob", "rule_versions").agg(
        collect_list(when(col("match.is_secret"), finding)).alias("findings")
    )


def _matches(rule: SecretRule) -> Column:
    """Return each match's end offset relative to the previous match's end, its length, and whether it is a secret."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    matches = transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        lambda segment: struct(
            lit(rule.kind).alias("kind"),
            lit(rule.version).alias("rule_version"),
            (length(segment["gap"]) + length(segment["whole"])).alias("advance"),
            length(segment["whole"]).alias("length"),
            (length(segment["secret"]) >= rule.min_length).alias("is_secret"),
        ),
    )
    rule_applies = array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return when(rule_applies, matches).otherwise(array())
