"""All addresses, numbers and codes in these tests are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from cursus.llm.context_patterns import BootstrapConfig
from cursus.llm.frames import read_table
from cursus.llm.personal_data import (
    personal_data_report,
    redact_personal_data,
    with_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    make_texts_df,
)


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    checksum = sum(
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(match)))
    )
    return 16 <= len(extract_digits(match)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts, **settings):
    spans_df = with_personal_data(make_texts_df(spark, texts), **settings).orderBy(
        "doc_id"
    )
    return [[tuple(span) for span in row.spans] for row in spans_df.collect()]


def test_detected_spans_match_reference_rules(spark, as_on_a_cluster):
    rng = random.Random(0)
    parts = [
        *"@@..  +-_(é\n",
        "\U0001f600",
        "a",
        "b.c",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
        "+49 ",
    ]
    parts += ["4111 1111 1111 1111", "4111111111111112", "555-0100", "x@y.z"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS[:9],
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "+1 10.20.30.40",
    ]
    texts += ["mail x@y.org"] * 1500
    spans_per_doc = collect_spans(spark, texts)
    assert [
        [span for span in spans if span[0] != "identifier"] for spans in spans_per_doc
    ] == [reference_spans(text) for text in texts]


def test_handles_long_character_runs_and_many_matches(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "+1" + "-" * 300_000]
    texts = [f"{run} x 1.2.3.4 m@example.org" for run in runs]
    texts += ["a@b" + ".c" * 100_000, "é m@example.org " * 3000]
    *spans_after_runs, long_email_spans, repeated_email_spans = collect_spans(
        spark, texts
    )
    for text, spans in zip(texts, spans_after_runs):
        assert [text[start:end] for _, start, end in spans] == [
            "m@example.org",
            "1.2.3.4",
        ]
    assert long_email_spans == [("email", 0, 200_003)]
    assert repeated_email_spans == reference_spans(texts[-1])


def test_bootstrapped_patterns_detect_unseen_identifiers(spark):
    first_hop = [f"QX-{n}071-B" for n in range(5)]
    second_hop = ["ZZ/4410/K", "030 555 0199"]
    lines = [f"Reach via: user{n}@example.org" for n in range(20)]
    lines += [f"reach via {code}" for code in first_hop]
    lines += [f"member code {code}" for code in first_hop + second_hop]
    lines += [f"invoice total {n}000.50" for n in range(10, 20)]
    lines += [f"the host{n}@example.org" for n in range(9)] + ["the 2019-2020"]
    texts = [
        f"{make_prose(9, n)} {line} {make_prose(9, -n)}" for n, line in enumerate(lines)
    ]
    texts.append("the end " * 200)

    def detect_identifiers(**settings):
        text_spans = zip(texts, collect_spans(spark, texts, **settings), strict=True)
        return {
            t[start:end]
            for t, spans in text_spans
            for kind, start, end in spans
            if kind == "identifier"
        }

    assert detect_identifiers(bootstrap=BootstrapConfig(iterations=1)) == set(first_hop)
    assert detect_identifiers() == set(first_hop + second_hop)


def test_redaction_handles_edge_cases_duplicates_and_column_collisions(spark):
    redactions = {
        "é\U0001f600 a@b.org, 10.0.0.1.": "é\U0001f600 [EMAIL], [IP].",
        "+1 10.20.30.40 or 4111-1111-1111-1111": "[PHONE] or [CARD]",
        "1.2.3.4@b.org+1 555 010 0199 ok": "[EMAIL][PHONE] ok",
    }
    texts = [
        *redactions,
        *redactions,
        "4111111111111112 is no card, 1.2.3 no address",
        *EDGE_CASE_TEXTS,
    ]
    colliding_columns = dict.fromkeys(
        ("spans", "found", "text_key", "kind", "salt"), F.lit("mine")
    )
    rows = [(n % 3 or None, text, f"{n:02}") for n, text in enumerate(texts)]
    documents_df = make_documents_df(spark, rows).withColumns(colliding_columns)
    redacted_df = redact_personal_data(documents_df).orderBy("source")
    assert redacted_df.columns == documents_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        redactions.get(text, text) for text in texts
    ]
    assert redacted_df.drop("text").collect() == documents_df.drop("text").collect()


def test_empty_input_returns_no_rows(spark):
    assert collect_spans(spark, []) == []


def test_report_matches_reference_spans(spark, medium_tables):
    texts = dict(
        read_table(spark, medium_tables, "documents").select("doc_id", "text").collect()
    )
    report = personal_data_report(spark, medium_tables).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in REFERENCE_RULES
        )
