"""Tests for PII sanitization, checked against plain regexes. All personal data is synthetic."""

import hashlib
import math
import random
import re

from cabstand.llm import privacy, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_detects_pii_in_edge_case_and_adversarial_texts(spark):
    fragments = [*" .-_@+(😀é\n0", "a@b.c", "1.2.3.4", "256", "007"]
    fragments += ["4111 1111-1111 1111", "+49 30 1234"]
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=12))) for n in range(100, 900)
    ]
    rows += [
        (10, "1 " * 50_000),
        (11, "a@" + "b." * 50_000),
        (12, "😀 10.0.0.1, " * 5_000),
    ]
    results = privacy.find_personal_data(make_documents_df(spark, rows)).collect()
    actual = (
        (row.doc_id, tuple(tuple(s) for s in row.spans if s.kind in PATTERNS))
        for row in results
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_pii_spans(text)) for doc_id, text in rows
    )


def test_terms_are_sanitized_by_disclosure_risk(spark):
    email_texts = [
        f"w{n}a the Quillby ann@mail.example lighthouse w{n}b" for n in range(3)
    ]
    duplicate_texts = ["the Zorn wrote from 10.0.0.7 once"] * 3
    other_texts = ["a lighthouse", "call +1 4111 1111 1111 or see MARSH fever", None]
    texts = (
        email_texts
        + duplicate_texts
        + other_texts
        + [f"the {generate_text(n, 5)}" for n in range(91)]
    )
    # Three of the four documents with "lighthouse" also contain the email address.
    assert 0.8 < math.log(3 / 4 / (3 / 100)) / math.log(100 / 3) < 0.95

    docs_df = make_documents_df(spark, enumerate(texts))
    sanitized_df = privacy.sanitize(
        docs_df, privacy.PrivacyPolicy(protected_terms=("marsh fever",))
    )
    assert sanitized_df.columns == docs_df.columns
    assert [row.text for row in sanitized_df.orderBy("doc_id").collect()] == [
        # Words seen in only one distinct text are generalized, not removed like "Quillby".
        *["[WORD] the  [EMAIL] [WORD] [WORD]"] * 3,
        *["the [NAME] [WORD] [WORD] [IP] [WORD]"] * 3,
        "a lighthouse",
        "[WORD] [PHONE] [WORD] [WORD] [PROTECTED]",
        *texts[8:],
    ]


def sanitize_texts(spark, texts):
    sanitized_df = privacy.sanitize(make_documents_df(spark, enumerate(texts)))
    return [row.text for row in sanitized_df.orderBy("doc_id").collect()]


def test_removes_name_correlated_with_email_regardless_of_distance(spark):
    bodies = [
        f"{generate_text(n, 2)} {generate_text(0, 200 * (n > 1))}" for n in range(10)
    ]
    messages = [f"Quillby: {body} ann@mail.example" for body in bodies]
    expected = [f": {body} [EMAIL]" for body in bodies]
    assert sanitize_texts(spark, messages + 9 * bodies) == expected + 9 * bodies


def test_scores_single_mention_and_shared_footer_with_low_support_smoothing(spark):
    footer_texts = [
        f"note{n} {'write to us ' * 10}Quillby ann@mail.example" for n in range(30)
    ]
    plain_texts = ["write to us"] * 69
    assert sanitize_texts(
        spark, ["write to Zorn z@mail.test", *footer_texts, *plain_texts]
    ) == [
        "write to [NAME] [EMAIL]",
        *(f"note{n} {'write to us ' * 10} [EMAIL]" for n in range(30)),
        *plain_texts,
    ]


def test_flagged_terms_match_brute_force_scoring(spark):
    rng = random.Random(1)
    addresses = [f"10.0.0.{n}" for n in range(12)]
    suffixes = [" ".join(rng.sample(addresses, n % 3 * (n < 20))) for n in range(150)]
    texts = [
        f"{generate_text(n % 140, 40)} {suffix}" for n, suffix in enumerate(suffixes)
    ]
    texts += [*texts[:5], f"{generate_text(999, 40)} 10.0.1.1 10.0.1.2"]
    terms = {text: set(re.findall(r"\w+", text)) for text in texts}

    def compute_disclosure_risk(entity, term):
        entity_texts = [text for text in texts if entity in text.split()]
        cooccurrences = [text for text in entity_texts if term in terms[text]]
        prior = len(entity_texts) / len(texts)
        smoothing = 0.5 * len(cooccurrences) / len(set(cooccurrences))
        posterior = (len(cooccurrences) + smoothing * prior) / (
            sum(term in terms[t] for t in texts) + smoothing
        )
        return math.log(posterior / prior) / -math.log(prior)

    expected = [
        (n, "removed" if risk >= 0.95 else "generalised", *word.span())
        for n, text in enumerate(texts)
        for word in re.finditer(r"[^\W\d]+", text)
        if (
            risk := max(
                (compute_disclosure_risk(e, word[0]) for e in text.split()[40:]),
                default=0,
            )
        )
        >= 0.8
    ]
    results = privacy.find_personal_data(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    actual = [
        (row.doc_id, *span)
        for row in results
        for span in row.spans
        if span.kind != "ip"
    ]
    assert expected and to_multiset(actual) == to_multiset(expected)


def test_sanitize_merges_overlapping_spans_and_updates_n_chars(spark):
    text = "😀" * 600 + " 4111111111111111@1.2.3.4 and 1.2.3.4!"
    docs_df = make_documents_df(spark, [(1, text), (1, text)]).selectExpr(
        "*", "0L AS n_chars"
    )
    expected = "😀" * 600 + " [EMAIL] and [IP]!"
    assert to_multiset(privacy.sanitize(docs_df).select("text", "n_chars")) == {
        (expected, len(expected)): 2
    }


def test_empty_table(spark):
    assert privacy.find_personal_data(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, medium_dir):
    texts = dict(read_sample_rows(medium_dir, "doc_id", "text"))
    results = queries.personal_data(spark, medium_dir).collect()
    assert len(results) == len(texts)
    for doc_id, *counts, digest, spans in results:
        expected_spans = find_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(",")) and bool(spans) == bool(
            expected_spans
        )
