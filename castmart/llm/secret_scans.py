"""Incremental secret scanning across all versions of all files, tracked in a ledger table.

Each file version is a blob addressed by the SHA-256 of its content. The ledger records which rule versions each blob
was scanned with, and their findings. A run scans only the missing (blob, rule version) pairs and joins the findings
back to every path that references the blob. The ledger stores offsets and fingerprints, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castmart.functions.arrays import let
from castmart.llm.frames import (
    digest_bytes,
    join_one_row_per_key,
    unique_column_name,
    text_or_empty,
)
from castmart.llm.spans import (
    format_spans,
    find_matches,
    sort_spans,
    filter_spans_by_kind,
)
from castmart.llm.tables import read_texts
from castmart.operators.joins import aggregate_for_skew_join
from castmart.runtime import staged
from castmart.sources.warehouse import Table, TableSpec, Warehouse


class SecretRule(NamedTuple):
    """A detection rule: a Java regex, the capture group holding the secret, and the secret's minimum length.

    Matches are leftmost and non-overlapping; those whose secret is too short are dropped. Texts without the literal
    `trigger` are skipped, so every match must contain it.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1
    trigger: str = ""

    @property
    def version(self) -> str:
        """An identifier hashed from all fields, so that editing a rule forces a rescan."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16, trigger="AKIA"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# The published formats of PEM keys, JSON web tokens, URL credentials and some services' tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,30}PRIVATE KEY-----)?",
        trigger="PRIVATE KEY-----",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*+", trigger=".eyJ"
    ),
    SecretRule(
        "url_password", r"(?<=://)[^\s:/@]++:([^\s/@]++)(?=@)", 1, 4, trigger="://"
    ),
    SecretRule("bearer", r"Bearer ([\w.~+/-]++=*)", 1, 20, trigger="Bearer "),
    SecretRule(
        "service_token",
        r"\b(?:gh[pousr]|github_pat|npm|hf|[sr]k_live)_(\w++)",
        1,
        24,
        trigger="_",
    ),
    SecretRule("chat_token", r"\bxox[abprs]-([A-Za-z0-9-]++)", 1, 10, trigger="xox"),
)
RULES = (*BASE_RULES, *FORMAT_RULES)

_FINDINGS_SCHEMA = "array<struct<start: int, end: int, kind: string, fingerprint: string, rule: string>>"
LEDGER = TableSpec(
    "secret_scan_ledger",
    f"blob_id binary, rules array<string>, findings {_FINDINGS_SCHEMA}",
)


def scan_for_secrets(
    file_versions: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[SecretRule] = RULES,
    text_column: str = "text",
) -> DataFrame:
    """Update the warehouse's scan ledger, and add `blob_id` and `findings` to every row.

    Each finding has `start`, `end`, `kind`, the secret's `fingerprint` and the `rule` version. Findings are sorted by
    start, then by the order of `rules`. No id column is required; other columns, such as path or commit, pass through.
    Null and empty texts map to the same blob, which has no findings. Only rule versions in `rules` are reported.
    """
    ledger = warehouse.table(LEDGER)
    update_ledger(file_versions, ledger, rules, text_column)
    active_findings = F.filter(
        "findings",
        lambda finding: finding["rule"].isin([rule.version for rule in rules]),
    )
    blob_column = unique_column_name(file_versions, "blob")
    findings_column = unique_column_name(file_versions, "found")
    merged = sort_spans(
        F.flatten(F.collect_list(active_findings)), [rule.kind for rule in rules]
    )
    by_blob = aggregate_for_skew_join(
        ledger.read().filter(F.size(active_findings) > 0), "blob_id", merged
    ).toDF(blob_column, findings_column)
    return (
        file_versions.withColumn(blob_column, _compute_blob_id(text_column))
        .join(by_blob, blob_column, "left")
        .withColumns(
            {
                "blob_id": F.lower(F.hex(blob_column)),
                "findings": F.coalesce(
                    findings_column, F.array().cast(_FINDINGS_SCHEMA)
                ),
            }
        )
        .drop(blob_column, findings_column)
    )


def update_ledger(
    file_versions: DataFrame,
    ledger: Table,
    rules: Sequence[SecretRule] = RULES,
    text_column: str = "text",
) -> None:
    """Scan each distinct blob with its pending rule versions, and append the results in a single write."""
    if not rules:
        raise ValueError("at least one rule is needed")
    rules_by_version = {rule.version: rule for rule in rules}
    blobs = file_versions.select(
        _compute_blob_id(text_column).alias("blob_id"),
        text_or_empty(text_column).alias("text"),
    )
    scanned = (
        ledger.read()
        .groupBy("blob_id")
        .agg(F.flatten(F.collect_list("rules")).alias("done"))
    )
    missing_rules = F.array_except(
        F.lit(list(rules_by_version)), F.coalesce("done", F.array())
    )
    pending = staged(
        blobs.select("blob_id")
        .distinct()
        .join(scanned, "blob_id", "left")
        .select("blob_id", missing_rules.alias("rules"))
        .filter(F.size("rules") > 0),
        "unscanned-blobs",
    )
    if pending.isEmpty():
        return
    blobs_to_scan = join_one_row_per_key(
        blobs,
        pending,
        "blob_id",
        row_bytes=96 + sum(len(version) + 16 for version in rules_by_version),
    )
    ledger.append(
        blobs_to_scan.withColumn(
            "findings", F.concat(*map(_apply_rule, rules_by_version.values()))
        )
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the three base rules, and spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]
    findings = F.col("findings")
    return scan_for_secrets(
        read_texts(spark, data_dir), Warehouse.scratch(spark)
    ).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(findings, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(findings, base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(findings).alias("spans"),
        "blob_id",
    )


def _compute_blob_id(text_column: str) -> Column:
    return digest_bytes(F.sha2(text_or_empty(text_column), 256))


def _apply_rule(rule: SecretRule) -> Column:
    """Return a rule's findings in a blob's `text`, or an empty array if it is not in the blob's pending `rules`."""

    def build_finding(match: Column, secret: Column) -> Column:
        fingerprint = F.sha2(secret, 256).substr(1, 16)
        finding = F.struct(
            match["start"],
            match["end"],
            F.lit(rule.kind),
            fingerprint,
            F.lit(rule.version),
        )
        return F.when(F.length(secret) >= rule.min_length, finding)

    def extract_findings(matches: Column) -> Column:
        secrets = F.regexp_extract_all("text", F.lit(rule.pattern), rule.secret_group)
        findings = F.zip_with(
            matches, secrets if rule.secret_group else matches["value"], build_finding
        )
        return F.when(
            F.size(matches) > 0, F.array_compact(findings).cast(_FINDINGS_SCHEMA)
        )

    should_scan = F.array_contains("rules", rule.version) & F.col("text").contains(
        rule.trigger
    )
    return F.coalesce(
        F.when(
            should_scan,
            let(find_matches(F.col("text"), rule.pattern), extract_findings),
        ),
        F.array(),
    )
