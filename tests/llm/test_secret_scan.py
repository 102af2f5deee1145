"""Tests for secret detection, classification and redaction. All credentials here are fake."""

import hashlib
import re
from random import Random

from sensorlake.llm import queries
from sensorlake.llm.secret_scan import ProvenanceConfig, redact_secrets, scan_secrets
from sensorlake.operators.joins import BROADCAST_LIMIT_SETTING
from sensorlake.session import settings
from tests.building import values
from tests.comparing import physical_plan
from tests.llm.corpus import create_documents_df, collect_ordered_column

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
FRAGMENTS = [
    "token",
    "API_KEY",
    "Passwd",
    "to\u212aen",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "\U0001f511",
]
FRAGMENTS += ["AKIA", "MADE0UP1", "0123456789ab", "x", "é", "secret=", "token:"]


def find_base_rule_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_base_spans_match_python_regex_reference(spark, tmp_path, texts):
    rng = Random(0)
    corpus = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(200)]
    corpus += [
        *texts,
        "AKIA" + "0" * 15,
        "AKIA" + "0" * 16,
        "f" * 23,
        "token=abcdef " * 3000,
    ]
    create_documents_df(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.secret_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    for text, (_, *counts, digest, spans, _, _) in zip(
        corpus, values(result_df), strict=True
    ):
        expected = find_base_rule_spans(text or "")
        formatted_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in BASE_RULES
        ]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(tuple(BASE_RULES))
        ] == formatted_spans


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    spans_by_text = {
        '\U0001f511 Password = "madeup1"': "assign:2:21",
        f"token={'1a' * 12}": "assign:0:30,hex:6:30",
        f"AKIA{'Q7' * 8}TOKEN:madeup1 token=short": "access:0:25,assign:20:33",
    }
    create_documents_df(spark, list(spans_by_text)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    digests = collect_ordered_column(
        queries.secret_spans(spark, str(tmp_path)), "base_sha256"
    )
    assert digests == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in spans_by_text.values()
    ]


def test_value_shared_across_owners_and_distinct_texts_is_classified_as_example(spark):
    example_key = "sk-" + "madeup" * 4
    live_key = "sk-" + "unreal" * 4
    tutorial_docs = [
        {"text": f"token=abc123 {example_key} {i}", "source": f"o{i}"} for i in range(3)
    ]
    single_owner_docs = [
        {"text": f"token=own456 {i}", "source": "o1"} for i in range(3)
    ]
    mirrored_docs = [
        {"text": live_key, "source": source} for source in ("o1", "o2", "o3", None)
    ]
    documents_df = create_documents_df(
        spark,
        [*tutorial_docs, *single_owner_docs, *mirrored_docs, "password: changeme"],
    )

    def collect_verdicts(provenance: ProvenanceConfig) -> list[list[tuple]]:
        findings_per_doc = collect_ordered_column(
            scan_secrets(documents_df, provenance), "secrets"
        )
        fields = ("kind", "verdict", "n_owners", "n_repositories")
        return [
            [tuple(map(finding.get, fields)) for finding in findings]
            for findings in findings_per_doc
        ]

    with settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        assert collect_verdicts(ProvenanceConfig()) == [
            *[[("assign", "example", 3, 3)]] * 3,
            *[[("assign", "live", 1, 3)]] * 3,
            *[[("vendor", "live", 3, 1)]] * 4,
            [("assign", "placeholder", 1, 1)],
        ]
    assert collect_verdicts(ProvenanceConfig(repository="doc_id"))[6:10] == [[]] * 4


def test_shuffle_fallback_matches_broadcast_join(spark):
    corpus = [None, "", "plain words", "a" * 20, "token=short", *["token=madeup1"] * 3]
    documents_df = create_documents_df(spark, corpus)
    broadcast_df = scan_secrets(documents_df)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        shuffled_df = scan_secrets(documents_df)
        assert shuffled_df.columns == broadcast_df.columns
        assert collect_ordered_column(shuffled_df, "secrets") == collect_ordered_column(
            broadcast_df, "secrets"
        )
        assert list(map(len, collect_ordered_column(shuffled_df, "secrets"))) == [
            0,
            0,
            0,
            0,
            0,
            1,
            1,
            1,
        ]
        assert "Union" in physical_plan(
            shuffled_df
        ) and "Broadcast" not in physical_plan(shuffled_df)


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark):
    expected_by_text = {
        None: None,
        "nothing here": "nothing here",
        f'\U0001f511 token = "{"1a" * 12}", é': '\U0001f511 token = "[SECRET]", é',
        f"secret:x{'2b' * 12}y and passwd=example1": "secret:[SECRET] and passwd=[EXAMPLE]",
        f"{'MadeUp7' * 5}== then AKIA{'Q7' * 8}": "[SECRET] then [SECRET]",
    }
    redacted_df = redact_secrets(
        scan_secrets(create_documents_df(spark, list(expected_by_text)))
    )
    assert collect_ordered_column(redacted_df, "text") == list(
        expected_by_text.values()
    )
    assert not any(
        find_base_rule_spans(text or "") for text in expected_by_text.values()
    )


def test_redaction_matches_sequential_replacement(spark):
    rng = Random(1)
    corpus = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 900))) for _ in range(100)
    ]
    corpus += [
        "\U0001f511" * length + "3c" * 12 for length in (0, 232, 255, 256, 257, 512)
    ]
    scanned_df = scan_secrets(create_documents_df(spark, corpus))
    expected = []
    for text, findings in zip(
        corpus, collect_ordered_column(scanned_df, "secrets"), strict=True
    ):
        redacted_text, end = "", 0
        for finding in findings:
            if finding["start"] >= end:
                redacted_text += text[end : finding["start"]]
                redacted_text += (
                    "[SECRET]" if finding["verdict"] == "live" else "[EXAMPLE]"
                )
            end = max(end, finding["end"])
        expected.append(redacted_text + text[end:])
    assert collect_ordered_column(redact_secrets(scanned_df), "text") == expected


def test_long_checksum_list_is_fully_detected_and_redacted(spark, tmp_path):
    line_count = 20_000
    listing = "".join(f"é token={no + 1:032x} file{no}\n" for no in range(line_count))
    documents_df = create_documents_df(spark, [listing])
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    counts_df = queries.secret_spans(spark, str(tmp_path)).select(
        "n_assign", "n_hex", "n_live"
    )
    assert values(counts_df) == [(line_count, line_count, line_count)]
    (redacted_text,) = collect_ordered_column(
        redact_secrets(scan_secrets(documents_df)), "text"
    )
    assert redacted_text.splitlines() == [
        f"é token=[SECRET] file{no}" for no in range(line_count)
    ]
