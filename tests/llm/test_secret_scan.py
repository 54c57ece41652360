"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlake.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    SECRET_KINDS,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import collect_by_key, rows

HEX = "3f9a1c07be54d2e86a0b7c41"
ACCESS = "AKIA" + "Q7ZP2M4XW9RT5KLB"
RANDOM = "q8Zr3LmX0vTb7KpW2yHd9NcF4sJg"
FRAGMENTS = [
    HEX,
    HEX[:23],
    ACCESS,
    ACCESS[:19],
    "token",
    "API_Key",
    "ſecret",
    "passwd",
    *"=:\"' \né😀",
    "abc",
    "x1",
]


def reference_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def entropy_spans(text: str | None) -> list[tuple[str, int, int]]:
    def has_high_entropy_window(candidate: str) -> bool:
        return any(
            set(window := candidate[start : start + size]) <= set(alphabet)
            and entropy(window) >= min_entropy - 1e-9
            for alphabet, size, min_entropy in CHARACTER_CLASSES
            for start in range(len(candidate) - size + 1)
        )

    return [
        ("entropy", *match.span())
        for match in re.finditer("[A-Za-z0-9+/_-]+", text or "")
        if has_high_entropy_window(match[0])
        and not any(re.search(pattern, match[0]) for pattern in ALLOW_LIST)
    ]


def scan_secret_spans(
    spark, texts: list[str | None], **options
) -> list[list[tuple[str, int, int]]]:
    docs = with_conflicting_columns(
        frame(spark, list(enumerate(texts))), "secrets"
    ).repartition(4)
    spans_by_id = collect_by_key(find_secrets(docs, **options), "doc_id", "secrets")
    return [
        [tuple(span.values()) for span in spans_by_id[doc_id]]
        for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(400)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "token=token: abcdefg",
        "😀" * 1024 + HEX,
        f"é😀 token: {HEX}\n" * 3000,
    ]


def test_pattern_spans_match_reference_regex_search(spark, texts):
    for text, spans in zip(texts, scan_secret_spans(spark, texts)):
        assert [
            span for span in spans if span[0] != "entropy"
        ] == reference_pattern_spans(text)
        assert spans == sorted(
            spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
        )


def test_entropy_spans_match_brute_force_reference(spark, texts):
    rng = random.Random(3)

    def generate_fragment() -> str:
        alphabet = rng.choice(CHARACTER_CLASSES).alphabet
        letters = rng.sample(alphabet, rng.randint(4, len(alphabet)))
        return "".join(rng.choices(letters, k=rng.randint(15, 45))) + rng.choice(
            ["", "", " ", "é", "😀", "-", "/"]
        )

    texts = [
        *texts,
        *(
            "".join(generate_fragment() for _ in range(rng.randint(1, 6)))
            for _ in range(500)
        ),
    ]
    expected = list(map(entropy_spans, texts))
    assert [
        [span for span in spans if span[0] == "entropy"]
        for spans in scan_secret_spans(spark, texts)
    ] == expected
    assert 100 < sum(map(bool, expected[-500:])) < 450


@pytest.mark.parametrize(
    "kind", CHARACTER_CLASSES, ids=["hex", "upper", "lower", "base64"]
)
def test_incremental_entropy_matches_per_window_reference(spark, kind):
    rng = random.Random(1)
    runs = [
        "".join(rng.choices(kind.alphabet[: rng.randint(1, 70)], k=kind.window + n))
        for n in range(60)
    ]
    expected = [
        max(entropy(run[start:][: kind.window]) for start in range(n + 1))
        for n, run in enumerate(runs)
    ]
    actual = frame(spark, list(enumerate(runs))).withColumn(
        "peak", max_window_entropy(F.col("text"), kind)
    )
    assert collect_by_key(actual, "doc_id", "peak") == pytest.approx(
        dict(enumerate(expected)), abs=1e-9
    )


def test_detects_high_entropy_strings_despite_padding_and_ignores_benign_values(spark):
    secrets = [
        RANDOM,
        "z" * 90 + RANDOM + "z" * 90,
        HEX.upper(),
        "JBSWY3DPK5XXE3DEGQ7MZ2RT",
    ]
    benign = [
        "7d9f2c1e-84ab-4e36-b5c0-19f3a6d8e247",
        "sha256-" + RANDOM,
        "EXAMPLE" + RANDOM,
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "org/licenses/Quick-JUMPY_fox2/by-2024",
        "TheQuickBrownFoxJumpsOverALazyDog",
    ]
    texts = [f"é {value}." for value in [*secrets, *benign, "z1" * 30]]
    full_spans = [[("entropy", 2, len(text) - 1)] for text in texts]
    assert scan_secret_spans(spark, texts) == full_spans[:4] + [[]] * 7
    assert scan_secret_spans(spark, texts[5:], allow_list=()) == full_spans[5:-1] + [[]]


@pytest.mark.parametrize(
    "letters, recalls",
    [
        ("ABCDEF", (0.95, 0.99, 0.99)),
        (string.ascii_uppercase, (0.95, 0.99, 0.99)),
        (string.ascii_lowercase, (0.95, 0.99, 0.99)),
        (string.ascii_letters + "+/", (0.9, 0.98, 0.99)),
    ],
    ids=["hex", "upper", "lower", "base64"],
)
def test_random_keys_of_each_alphabet_are_redacted(spark, letters, recalls):
    rng = random.Random(2)
    for length, min_recall in zip((24, 32, 40), recalls):
        keys = [
            "".join(rng.choices(letters + string.digits, k=length)) for _ in range(1000)
        ]
        redacted = [
            row["text"]
            for row in rows(
                redact_secrets(frame(spark, list(enumerate(keys))).repartition(4))
            )
        ]
        assert redacted.count("[REDACTED]") >= min_recall * len(keys)


def test_redaction_replaces_exactly_the_detected_spans(spark, texts):
    docs = with_conflicting_columns(
        frame(spark, list(enumerate(texts))), "secrets"
    ).repartition(4)
    actual = collect_by_key(redact_secrets(docs, "§"), "doc_id", "text", "secrets")
    for doc_id, (text, spans) in enumerate(zip(texts, scan_secret_spans(spark, texts))):
        secret_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        expected = text and re.sub(
            "§+",
            "§",
            "".join("§" if i in secret_offsets else c for i, c in enumerate(text)),
        )
        redacted, extra = actual[doc_id]
        assert (redacted and re.sub("§+", "§", redacted), extra) == (expected, "extra")


def test_scan_requires_no_python_udfs_shuffle_or_doc_ids(spark):
    docs = spark.range(2).select(
        F.lit(None).alias("doc_id"),
        F.repeat(F.lit(HEX), F.col("id") * 0 + 1).alias("text"),
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        physical_plan(find_secrets(redact_secrets(docs))),
    )
    assert [row["text"] for row in rows(redact_secrets(docs))] == ["[REDACTED]"] * 2
    assert scan_secret_spans(spark, []) == []
