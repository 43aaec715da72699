"""Tests that strict PII spans match reference regexes and boosted trees classify loose candidates."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns
from tests.support import read_table_rows
from tillbook.llm import boosting, jobs
from tillbook.llm.pii import find_personal_data, redact_personal_data, train_detector
from tillbook.llm.pii_candidates import KINDS
from tillbook.llm.pii_examples import generate_synthetic_examples

# All addresses and numbers in these tests are synthetic or published test values.
FRAGMENTS = [
    *"@.-+ ()a0é\n\U0001f600",
    "255.",
    "256",
    "1.2.3.4",
    "a@b.c",
    "4111 1111 1111 1111",
    "+33 61234",
]


def passes_luhn(digits):
    digit_sums = [
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    ]
    return sum(digit_sums) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, _: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts):
    return [
        row.text
        for row in redact_personal_data(documents(spark, texts), detector).collect()
    ]


def test_strict_spans_match_reference_regexes(spark, detector):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f@g.h",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000255.1.1.1",
    ]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(2000)
    ]
    for row in find_personal_data(documents(spark, texts), detector).collect():
        assert [span[:3] for span in row.spans if span.strict] == reference_spans(
            row.text
        )


def test_handles_long_character_runs_and_many_spans(spark, detector):
    long_runs = [
        "a" * 500_000 + "@",
        "1" * 300_000,
        "1 " * 20_000,
        "+1" + "(" * 300_000,
    ]
    redacted = redact_texts(
        spark, detector, [*long_runs, "a@b" + ".c" * 100_000, "é a@b.cd " * 20_000]
    )
    assert redacted == [*long_runs, "<EMAIL>", "é <EMAIL> " * 20_000]


def test_classifies_loose_candidates_by_format_and_context(spark, detector):
    pii_cases = {
        "You can call me on 0612345678 tonight.": "You can call me on <PHONE> tonight.",
        "Our office: (212) 555-0147": "Our office: <PHONE>",
        "Write to jane.roe [at] example [dot] org please": "Write to <EMAIL> please",
        "Seen from 2001:db8::8a2e:370:7334 twice": "Seen from <IP> twice",
        "My card 4111 1111 1111 1112 was refused": "My card <CARD> was refused",
        "Visa 4111 1111 1111 1111 09 27": "Visa <CARD> 09 27",
    }
    clean_texts = [
        "Your order 0612345678 has shipped.",
        "The tracking code 9400111899223344 is valid.",
        "It rained on 2024-03-17 at 10:45:59, as in 1914-1918.",
        "A town of 1 250 000 people, see ISBN 978-3-16-148410-0 and pi = 3.1415926.",
        "Now look at the dot product.",
    ]
    assert redact_texts(spark, detector, [*pii_cases, *clean_texts]) == [
        *pii_cases.values(),
        *clean_texts,
    ]


def test_precision_and_recall_on_holdout_set(spark, detector):
    holdout_df = generate_synthetic_examples(spark, 15_000).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    rows = find_personal_data(holdout_df, detector, "found").collect()
    true_positives = sum(
        len(
            {tuple(span) for span in row.spans}
            & {predicted[:3] for predicted in row.found}
        )
        for row in rows
    )
    false_positives = sum(
        any(not predicted.strict for predicted in row.found)
        for row in rows
        if not row.spans
    )
    assert true_positives > 0.95 * sum(len(row.spans) for row in rows) > 1000
    assert false_positives < 0.03 * true_positives


def test_merges_overlapping_spans_and_preserves_columns(spark, detector):
    texts = [
        *EDGE_CASE_TEXTS,
        "\ufeff1.2.3.4@example.org\ufeff\U0001f600+1 10.20.30.40 5",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)),
        "spans",
        "_spans",
        "span",
        "_proposed",
    )
    result_df = redact_personal_data(docs_df, detector)
    assert result_df.columns == docs_df.columns
    assert [row.text for row in result_df.collect()] == [
        *EDGE_CASE_TEXTS,
        "\ufeff<EMAIL>\ufeff\U0001f600<PHONE>",
    ]
    assert redact_personal_data(docs_df.limit(0), detector).isEmpty()


def test_untrained_detector_redacts_only_strict_matches(spark):
    untrained = train_detector(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained, ["call 0612345678, a@b.c"]) == [
        "call 0612345678, <EMAIL>"
    ]


def test_sql_margins_match_tree_predictions(spark):
    features = np.random.default_rng(0).integers(0, 9, (600, 3))
    labels = (features[:, 0] > 2) & (features[:, 1] < 6)
    trees = boosting.fit_trees(features, labels, count=10)
    features_df = table(spark, "x array<int>", [(row,) for row in features.tolist()])
    margins = [
        row[0]
        for row in features_df.select(F.expr(boosting.margin_sql(trees, "x"))).collect()
    ]
    assert margins == pytest.approx(boosting.predict_margins(trees, features))
    assert np.array_equal(np.array(margins) > 0, labels)


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < boosting.sigmoid(0.5 * margins - 1)
    assert boosting.fit_platt_scaling(margins, labels) == pytest.approx(
        (0.5, -1), abs=0.06
    )


def test_job_hashes_strict_spans_without_udfs_or_shuffles(spark, medium_dir, capsys):
    result_df = jobs.personal_data_spans(spark, medium_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    texts_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(medium_dir, "documents")
    }
    for row in result_df.collect():
        spans = reference_spans(texts_by_id.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts_by_id
