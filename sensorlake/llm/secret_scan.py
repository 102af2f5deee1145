"""Secret detection that distinguishes real credentials from widely copied examples.

Regexes find candidates. Each candidate value is hashed, and the distinct repositories and owners of
each hash are counted across the corpus. A widespread value is classified as an *example*, an obvious
dummy value as a *placeholder*, and anything else as *live*. Matches of the three base patterns are
always reported; matches of the broader patterns are reported only when classified as live.

Implemented entirely with Spark SQL expressions. Candidates are counted and stored as hashes, never
as plaintext.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.columns import ColumnNamespace, let, text_or_empty
from sensorlake.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    hint_shuffle_join,
)
from sensorlake.session import materialize


class _SecretRule(NamedTuple):
    """Matches ``lead`` followed by ``value``. Values shorter than ``min_length`` are ignored."""

    name: str
    value: str
    lead: str = ""
    min_length: int = 0


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)

# Prefixes of well-known service tokens and JSON Web Tokens.
_VENDOR_PREFIX_PATTERN = (
    r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|hf_|npm_|eyJ)"
)
_TOKEN_CHAR = "[A-Za-z0-9+_-]"
_MIXED_CHAR_LOOKAHEADS = "".join(
    f"(?={_TOKEN_CHAR}*?[{char_range}])" for char_range in ("0-9", "A-Z", "a-z")
)

_SECRET_RULES = (
    _SecretRule("assign", "[A-Za-z0-9+/_.=-]+", lead=_ASSIGNMENT_PATTERN, min_length=6),
    _SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    _SecretRule("hex", "[0-9a-f]{24,}"),
    _SecretRule(
        "vendor",
        rf"(?<!{_TOKEN_CHAR}){_VENDOR_PREFIX_PATTERN}{_TOKEN_CHAR}{{20,}}(?:\.{_TOKEN_CHAR}{{10,}}){{0,2}}",
    ),
    _SecretRule(
        "opaque",
        rf"(?<!{_TOKEN_CHAR}){_MIXED_CHAR_LOOKAHEADS}{_TOKEN_CHAR}{{32,}}={{0,2}}",
    ),
)
BASE_KINDS = tuple(rule.name for rule in _SECRET_RULES[:3])

# Cheap prefilter: every rule except the first requires a run of at least 20 token characters.
_LONG_TOKEN_PATTERN = f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{20}}"

# Common placeholder keywords, or a single repeated character.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxx|^(.)\1*+$"
)

# Spark locates a code point by scanning from the start of the string, so texts are first split into
# slices of this length.
_SLICE_LENGTH = 256


@dataclass(frozen=True)
class ProvenanceConfig:
    """Provenance column names and the thresholds for classifying a value as an example.

    Without a ``repository`` column, each distinct text counts as one repository, so mirrors of a
    single leak don't make it an example. Null owners and repositories are not counted.
    """

    owner: str = "source"
    repository: str | None = None
    example_owners: int = 3
    example_repositories: int = 3


def scan_secrets(
    documents: DataFrame, ownership: ProvenanceConfig = ProvenanceConfig()
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full ``text``, ordered by start and kind.

    Each finding has kind, the value's start and end (0-based code point offsets, end exclusive),
    verdict, n_owners, n_repositories and match_start (for an assignment, the offset of its keyword).
    Matches of one kind are leftmost and non-overlapping, but different kinds may overlap. A null or
    empty text has no findings. All rows, including duplicates, and other columns are preserved; an
    existing ``secrets`` column is overwritten.
    """
    text = text_or_empty("text")
    text_key = F.sha2(text, 256)
    namespace = ColumnNamespace(
        documents,
        text=text,
        text_key=text_key,
        owner=F.col(ownership.owner),
        repository=F.col(ownership.repository) if ownership.repository else text_key,
    )
    matches = materialize(_extract_matches(namespace.rows))
    findings = materialize(_aggregate_findings(matches, ownership))
    return namespace.result(
        _join_findings(namespace.rows, findings),
        secrets=F.coalesce("secrets", F.array()),
    )


def redact_secrets(scanned_df: DataFrame) -> DataFrame:
    """Redact the findings of ``scan_secrets`` in ``text`` and drop the ``secrets`` column.

    Overlapping findings are merged into one span, which becomes ``[SECRET]`` if its first finding is
    live and ``[EXAMPLE]`` otherwise. Texts without findings, including nulls, are unchanged.
    """
    text = text_or_empty("text")
    secrets = F.col("secrets")

    def build_redacted_text(slices: Column, ends: Column) -> Column:
        # The finding at index i starts a new merged span if i findings end at or before its start.
        def redact_finding(finding: Column, i: Column) -> Column:
            mask = F.when(finding.verdict == "live", "[SECRET]").otherwise("[EXAMPLE]")
            prefix = _substring_from_slices(slices, ends[i], finding.start)
            return F.when(finding.start >= ends[i], F.concat(prefix, mask))

        suffix = F.substr(text, F.array_max(ends) + 1)
        return F.concat_ws("", F.transform(secrets, redact_finding), suffix)

    text_slices = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_SLICE_LENGTH}}}+"), 0)
    sorted_ends = F.sort_array(F.array_prepend(secrets.end, 0))
    redacted = let(
        text_slices,
        lambda slices: let(sorted_ends, lambda ends: build_redacted_text(slices, ends)),
    )
    output_text = F.when(F.size("secrets") > 0, redacted).otherwise(F.col("text"))
    return scanned_df.withColumn("text", output_text).drop("secrets")


def _substring_from_slices(slices: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)`` of a text that was split into ``slices``."""
    indices = F.sequence(
        (start / _SLICE_LENGTH).cast("int"), (end / _SLICE_LENGTH).cast("int")
    )
    concatenated = F.concat_ws("", F.transform(indices, lambda i: F.get(slices, i)))
    return F.substring(concatenated, start % _SLICE_LENGTH + 1, end - start)


def _may_match(text: Column) -> Column:
    has_assignment = (text.contains("=") | text.contains(":")) & text.rlike(
        _ASSIGNMENT_PATTERN
    )
    return has_assignment | text.rlike(_LONG_TOKEN_PATTERN)


def _join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``. If it is too large to broadcast, shuffle only texts that may match."""
    if is_broadcastable(findings):
        return df.join(F.broadcast(findings), "text_key", "left")
    is_candidate = _may_match(F.col("text"))
    joined = df.where(is_candidate).join(
        hint_shuffle_join(findings), "text_key", "left"
    )
    return joined.unionByName(df.where(~is_candidate), allowMissingColumns=True)


def _extract_matches(df: DataFrame) -> DataFrame:
    """Return one row per match, with its kind, index, and end offset from the previous match's end."""
    text = F.col("text")

    def match_rule(rule_index: int, rule: _SecretRule) -> Column:
        def build_match_struct(match: Column, match_index: Column) -> Column:
            return F.struct(
                F.lit(rule_index).alias("kind"),
                match_index.alias("nth"),
                (F.length(match.gap) + F.length(match.whole)).alias("advance"),
                F.length(match.whole).alias("match_length"),
                F.length(match.value).alias("length"),
                F.sha2(match.value, 256).alias("value_hash"),
                match.value.rlike(_PLACEHOLDER_PATTERN).alias("placeholder"),
            )

        pattern = f"{rule.lead}({rule.value})"
        parts = F.arrays_zip(
            F.split(text, pattern).alias("gap"),
            F.regexp_extract_all(text, F.lit(pattern), 0).alias("whole"),
            F.regexp_extract_all(text, F.lit(pattern), 1).alias("value"),
        )
        return F.transform(
            F.filter(parts, lambda match: match.whole.isNotNull()), build_match_struct
        )

    matches = F.concat(
        *[match_rule(rule_index, rule) for rule_index, rule in enumerate(_SECRET_RULES)]
    )
    return df.where(_may_match(text)).select(
        "text_key", "owner", "repository", F.inline(matches)
    )


def _aggregate_findings(matches: DataFrame, ownership: ProvenanceConfig) -> DataFrame:
    """Classify matches and collect them into a ``secrets`` array per distinct text with findings."""
    min_length = F.array(*[F.lit(rule.min_length) for rule in _SECRET_RULES])[
        F.col("kind")
    ]
    provenance_counts = materialize(
        matches.where(F.col("length") >= min_length)
        .groupBy("value_hash")
        .agg(
            F.count_distinct("owner").alias("n_owners"),
            F.count_distinct("repository").alias("n_repositories"),
        )
    )
    is_example = (F.col("n_owners") >= ownership.example_owners) & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("placeholder"), "placeholder")
        .otherwise("live")
    )
    match_window = Window.partitionBy("text_key", "kind").orderBy("nth")
    finding = F.struct(
        F.array(*[F.lit(rule.name) for rule in _SECRET_RULES])[F.col("kind")].alias(
            "kind"
        ),
        *("start", "end", "verdict", "n_owners", "n_repositories"),
        (F.col("end") - F.col("match_length")).alias("match_start"),
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "kind", finding.alias("finding")))
    )
    return (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window).cast("int"))
        .where(F.col("length") >= min_length)
        .join(broadcast_if_small(provenance_counts), "value_hash")
        .withColumns({"start": F.col("end") - F.col("length"), "verdict": verdict})
        .where((F.col("kind") < len(BASE_KINDS)) | (F.col("verdict") == "live"))
        .groupBy("text_key")
        .agg(sorted_findings.finding.alias("secrets"))
    )
