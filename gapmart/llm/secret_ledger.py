"""Incrementally scan all file versions for secrets, running each rule once per distinct text.

Texts are content-addressed: the blob ID is the SHA-256 of the text. The ledger is an append-only
Parquet directory that records which rule versions have scanned which blobs, and the offsets of any
findings. It never stores the secrets themselves. Each run scans only the (blob, rule version) pairs
missing from the ledger, then joins existing and new findings back to every path with that blob.
Everything runs in the JVM.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from gapmart.llm.expressions import (
    bind_once,
    find_all_matches,
    array_cumsum,
    text_or_empty,
)
from gapmart.llm.rows import join_lookup
from gapmart.operators.joins import balanced_lookup
from gapmart.operators.staging import observe
from gapmart.sources.filesystem import StoragePath


class SecretRule(NamedTuple):
    """A regex rule that detects one kind of secret.

    The secret is capture group `group`, which must end where the match ends. Matches whose secret
    is shorter than `min_length` are dropped. A finding spans only the secret, or the entire match
    if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A version identifier that changes whenever the rule definition changes."""
        # Omit `whole_match` when false, for compatibility with the versions in existing ledgers.
        fields = tuple(self) if self.whole_match else self[:-1]
        return f"{self.kind}@{hashlib.sha256(repr(fields).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Documented formats of PEM keys, JSON Web Tokens, service tokens and credentials in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token",
        r"(?=[gxs])(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_)[\w-]{20,}",
    ),
    SecretRule(
        "url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=4
    ),
)
ALL_RULES = BASE_RULES + FORMAT_RULES

_FINDINGS_TYPE = "array<struct<rule: string, start: long, end: long>>"
_LEDGER_SCHEMA = f"blob_id binary, rules array<string>, findings {_FINDINGS_TYPE}"


class SecretLedger:
    """The scan ledger at `path`, scoped to a set of rules. Concurrent writers are not supported.

    Null text is treated as the empty blob. An interrupted run never leaves partial entries, and
    the next run scans whatever is missing.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = ALL_RULES
    ):
        self._spark = spark
        self._folder = str(path)
        self._rules = tuple(rules)
        self._versions = lit([rule.version for rule in self._rules])

    def update(self, docs: DataFrame) -> int:
        """Scan `text` for the (blob, rule) pairs not yet in the ledger and return their count."""
        entries = self._entries().groupBy("blob_id")
        scanned_df = entries.agg(flatten(collect_set("rules")).alias("done"))
        blobs_df = docs.select(
            _blob_id().alias("blob_id"), text_or_empty().alias("text")
        )
        pending_rules = coalesce(
            array_except(self._versions, "done"), self._versions
        ).alias("rules")
        pending_df = balanced_lookup(blobs_df, scanned_df, ["blob_id"]).select(
            "blob_id", "text", pending_rules
        )
        pending_df = pending_df.filter(size("rules") > 0).dropDuplicates(["blob_id"])

        findings_per_rule = [
            when(
                array_contains("rules", rule.version), _find_secrets(col("text"), rule)
            )
            for rule in self._rules
        ]
        findings = (
            flatten(array_compact(array(*findings_per_rule)))
            .cast(_FINDINGS_TYPE)
            .alias("findings")
        )
        entries = pending_df.select("blob_id", "rules", findings)
        entries, observation = observe(entries, pairs=F.sum(size("rules")))
        entries.write.mode("append").parquet(self._folder)
        return observation.get["pairs"] or 0

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return every row of `docs`, replacing `text` with the `findings` recorded for its blob.

        Each finding has a `kind` and `start` and `end` offsets in code points (end exclusive).
        Findings are sorted by start offset, then by rule order. Each rule yields its leftmost
        non-overlapping matches. Findings from modified or removed rules are excluded. Duplicate
        rows are preserved, and an existing `findings` column is overwritten.
        """
        rank = array_position(self._versions, col("rule")).cast("int").alias("rank")
        kind = element_at(lit([rule.kind for rule in self._rules]), col("rank")).alias(
            "kind"
        )
        recorded_df = (
            self._entries().select("blob_id", inline("findings")).select("*", rank)
        )
        sortable_finding = struct(
            "start", "rank", struct(kind, "start", "end").alias("finding")
        )
        by_blob = recorded_df.filter(col("rank") > 0).groupBy("blob_id")
        findings_df = by_blob.agg(
            sort_array(collect_set(sortable_finding)).finding.alias("found")
        )

        joined_df = join_lookup(
            docs.withColumn("text", _blob_id()), {"blob_id": col("text")}, findings_df
        )
        row = (
            col("row")
            .withField("findings", coalesce("found", array()))
            .dropFields("text")
        )
        return joined_df.select(row.alias("row")).select("row.*")

    def _entries(self) -> DataFrame:
        exists = StoragePath(self._spark, self._folder).exists()
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            *([self._folder] if exists else [])
        )


def _blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_secrets(text: Column, rule: SecretRule) -> Column:
    """Return the findings of `rule` in `text`, or null if its pattern does not match."""

    def build_finding(span_text: Column, end: Column) -> Column:
        start = (end - length(span_text)).alias("start")
        return struct(lit(rule.version).alias("rule"), start, end.alias("end"))

    def null_if_too_short(finding: Column, secret: Column) -> Column:
        return when(length(secret) >= rule.min_length, finding)

    def locate_matches(matches: Column) -> Column:
        # Gaps and matches alternate, so the cumulative sum of their lengths gives the end offsets.
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        end_offsets = array_cumsum(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        secrets = (
            find_all_matches(text, rule.pattern, rule.group) if rule.group else matches
        )
        findings = zip_with(
            matches if rule.whole_match else secrets, end_offsets, build_finding
        )
        valid_findings = array_compact(zip_with(findings, secrets, null_if_too_short))
        return when(size(matches) > 0, valid_findings)

    return bind_once(find_all_matches(text, rule.pattern), locate_matches)
