"""Test PII detection against reference regexes. All names, numbers and keys here are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from pacegrid.llm import jobs
from pacegrid.llm.pii import estimate_reliability, detect_pii, redact
from pacegrid.operators.relational import create_local_df
from tests.llm.helpers import DOCS_SCHEMA, prose, has_python_operator, read_parquet_rows
from tests.support import sorted_rows


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def span_positions(spans, only_base=False):
    return [
        (s["kind"], s["start"], s["end"]) for s in spans if s["base"] or not only_base
    ]


def test_detects_pii_in_sample_documents(spark, sample_tables):
    texts = dict(read_parquet_rows(sample_tables, "documents", "doc_id", "text"))
    result_df = jobs.personal_data(spark, sample_tables)
    extra_kinds = set()
    rows = sorted_rows(result_df)
    assert len(rows) == len(texts) and not has_python_operator(result_df)
    for doc_id, *counts, digest, serialized_spans in rows:
        spans = base_spans(texts[doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            entry for entry in serialized_spans.split(",") if entry in expected
        ] == expected
        extra_kinds |= {
            entry.split(":")[0]
            for entry in serialized_spans.split(",")
            if entry not in expected
        }
    assert extra_kinds == {"", "credential"}


def test_base_spans_match_reference_on_random_texts(spark):
    fragments = [
        *"@.-+ ()_a19\n\x01é😀",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0255",
        "+49 30 1234567",
    ]
    fragments += ["4111 1111 1111 1111", "378282246310005"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    for doc_id, spans in sorted_rows(
        detect_pii(create_local_df(spark, enumerate(texts), DOCS_SCHEMA))
    ):
        assert span_positions(spans, only_base=True) == base_spans(texts[doc_id])


def test_labelers_detect_additional_pii_without_false_positives(spark):
    expected = {
        "😀 Call me on (415) 555-0132 now": "😀 Call me on [local_phone] now",
        "tel 4155550132, order 4155550133": "tel [local_phone], order 4155550133",
        "dial +1 (415) 555-0132.": "dial [phone].",
        "jo [at] example [dot] org": "[spelled_email]",
        "id 078-05-1120, not 000-00-0000": "id [national_id], not 000-00-0000",
        "pay GB82 WEST 1234 5698 7654 32 or GB00 WEST 1234": "pay [iban] or GB00 WEST 1234",
        "born on 1990-04-02; the war ended 1945-05-08": (
            "born on [birth_date]; the war ended 1945-05-08"
        ),
        "see 12 Baker Street today": "see [address] today",
        "ask Maria Zorvath about General Public License": "ask [name] about General Public License",
        "password=hunter2abc1 in commit 9f84c612aa5c": (
            "password=[credential] in commit 9f84c612aa5c"
        ),
        "nothing in 4111111111111112 or 1.2.3.999": "nothing in 4111111111111112 or 1.2.3.999",
        "x 1.2.3.4@example.org y": "x [email] y",
    }
    docs_df = create_local_df(spark, enumerate(expected), DOCS_SCHEMA)
    detected_df = docs_df.join(detect_pii(docs_df), "doc_id")
    assert (
        dict(
            sorted_rows(
                detected_df.select("text", redact(F.col("text"), F.col("spans")))
            )
        )
        == expected
    )


def test_handles_null_empty_duplicate_and_very_long_texts(spark):
    long_text = f"{prose(0, 50_000)} {'a' * 300_000} {'1 ' * 100_000}x {'7' * 100_000} "
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (4, long_text + "a@b.c"),
    ]
    rows.append((5, "a@b.c " * 20_000))
    docs_df = create_local_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "1 as spans", "2 as candidates"
    )
    actual = [
        (doc_id, span_positions(spans))
        for doc_id, spans in sorted_rows(detect_pii(docs_df))
    ]
    assert actual == [
        (1, []),
        (2, []),
        *[(3, [("email", 0, 5)])] * 2,
        (4, [("email", len(long_text), len(long_text) + 5)]),
        (5, [("email", 6 * n, 6 * n + 5) for n in range(20_000)]),
        (None, [("email", 0, 5)]),
    ]


def test_empty_input(spark):
    assert detect_pii(create_local_df(spark, [], DOCS_SCHEMA)).collect() == []


def test_estimates_labeler_reliability_without_ground_truth():
    accuracies = np.array([0.95, 0.8, 0.6, 0.7])
    votes = np.array(list(product([-1, 0, 1], repeat=len(accuracies))))
    likelihoods = sum(
        np.where(
            votes == 0, 1, np.where(votes == label, accuracies, 1 - accuracies)
        ).prod(axis=1)
        for label in (-1, 1)
    )
    assert np.allclose(
        estimate_reliability(votes, likelihoods * 1e5), accuracies, atol=0.01
    )
