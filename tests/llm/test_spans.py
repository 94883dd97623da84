"""Tests for PII and secret detection. All addresses, numbers and credentials here are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import boosting, pii, randomness, secret_scan
from tallyloom.llm.pii_examples import generate_training_examples
from tallyloom.llm.spans import matches, redact
from tallyloom.llm.sql_text import literal, prefix_scan
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import create_df


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(generate_training_examples(spark))


def extract_span_values(spans_df, by_rule: bool) -> list[list[tuple[str, str]]]:
    rows = spans_df.orderBy("doc_id").collect()
    return [
        [
            (s.kind, row.text[s.start : s.stop])
            for s in row.spans
            if s.by_rule == by_rule
        ]
        for row in rows
    ]


def random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return [
        "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))
        for _ in range(count)
    ]


def test_rules_match_reference_regexes_on_random_text(spark, model):
    rng = random.Random(1)
    fragments = [
        *"@.. -+(=:'\"\né😀\x00",
        *"a b_ 1 25. 300 4111111111111111 Token AKIA ABC123 deadbeef".split(),
    ]
    texts = [
        "".join(rng.choices(fragments, [rng.random() ** 4 for _ in fragments], k=60))
        for _ in range(1500)
    ]
    docs = create_documents_df(spark, texts)
    for spans_df, rules in [
        (pii.find_personal_data(docs, model), brute_force.PII_RULES),
        (secret_scan.find_secrets(docs), brute_force.SECRET_RULES),
    ]:
        spans = {
            (row.text, f"{s.kind}:{s.start}:{s.stop}")
            for row in spans_df.collect()
            for s in row.spans
            if s.by_rule
        }
        assert spans == {
            (text, span)
            for text in texts
            for span in brute_force.find_rule_spans(rules, text)
        }
        assert {span.split(":")[0] for _, span in spans} == set(rules)


def test_model_detects_pii_missed_by_rules(spark, model):
    cases = [
        ("Write to {} today", "email", "jane.doe [at] example [dot] com"),
        ("😀 Ring {}.", "phone", "(212) 555-0187"),
        ("my phone is {} ok", "phone", "2125550187"),
        ("SSN {}", "ssn", "219-09-9999"),
        ("pay {} now", "iban", "DE89370400440532013000"),
        ("seen {} again", "ip", "2001:db8:85a3:1:2:8a2e:370:7334"),
        ("{} 12 times", "card", "4111.1111.1111.1111"),
    ]
    spans_df = pii.find_personal_data(
        create_documents_df(
            spark, (template.format(value) for template, _, value in cases)
        ),
        model,
    )
    assert extract_span_values(spans_df, by_rule=False) == [
        [(kind, value)] for _, kind, value in cases
    ]


def test_no_false_positives_on_pii_lookalikes_or_prose(spark, model):
    texts = [
        "order 2125550187 has shipped",
        "On 2021-03-14 at 12:30:45 we met",
        "from 1914-1918 and 1939-1945",
        "ISBN 978-3-161-48410-1",
        "we met at noon. Then at home",
        "a total of 1 250 000 000",
        generate_text(3000, 1),
        "",
        None,
    ]
    assert (
        pii.find_personal_data(create_documents_df(spark, texts), model)
        .filter("size(spans) != 0")
        .collect()
        == []
    )


def test_detects_held_out_examples_with_calibrated_scores(spark, model):
    rows = pii.find_personal_data(
        generate_training_examples(spark, 1000, seed=1), model
    ).collect()
    labeled_spans = {(row.text, *label) for row in rows for label in row.marked}
    spans = {(row.text, s.start, s.stop, s.kind): s for row in rows for s in row.spans}
    is_correct, scores = np.array(
        [
            (key in labeled_spans, span.score)
            for key, span in spans.items()
            if not span.by_rule
        ]
    ).T
    assert len(labeled_spans & spans.keys()) > 0.93 * len(labeled_spans)
    assert is_correct.mean() > 0.9 and scores.mean() == pytest.approx(
        is_correct.mean(), abs=0.04
    )


def test_untrained_model_falls_back_to_rules(spark):
    untrained_model = pii.fit(generate_training_examples(spark, 0))
    spans_df = pii.find_personal_data(
        create_documents_df(spark, ["a@b.co SSN 219-09-9999"]), untrained_model
    )
    assert [span.kind for span in spans_df.first().spans] == ["email"]


def test_trees_learn_feature_interaction_and_sql_matches_predictions(spark):
    features = np.random.default_rng(1).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 6)
    trees = boosting.fit_trees(features[:400], labels[:400], count=8)
    margins = boosting.predict(trees, features)
    assert ((margins > 0) == labels)[400:].all()
    sql_margins = create_df(spark, zip(features.tolist()), "f array<int>").selectExpr(
        boosting.trees_to_sql(trees, "f")
    )
    assert [row[0] for row in sql_margins.collect()] == pytest.approx(margins)


def test_redaction_masks_the_union_of_spans(spark):
    texts = ["é😀 token=" + "0a" * 20 + " and AKIA" + "B7" * 8, "nothing", "", None]
    redacted_df = (
        secret_scan.find_secrets(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .select(redact(mask="#"))
    )
    assert [row[0] for row in redacted_df.collect()] == ["é😀 # and #", *texts[1:]]


def test_prefix_sums_across_blocks(spark):
    lengths = [0, 1, 37, 38, 39, 1000]
    df = create_df(spark, [(list(range(n)),) for n in lengths], "x array<int>")
    sums = [
        row[0] for row in df.selectExpr(prefix_scan("x", "so_far + item")).collect()
    ]
    assert sums == [[k * (k - 1) // 2 for k in range(n + 1)] for n in lengths]


def test_very_long_tokens_do_not_hang_or_overflow_the_stack(spark, model):
    docs = create_documents_df(
        spark,
        [
            "a" * 300_000 + " @ ",
            "1-" * 100_000,
            "x@y" + ".z" * 100_000,
            "aB3" * 100_000,
        ],
    )
    counts = [
        row[0]
        for row in pii.find_personal_data(docs, model).select(F.size("spans")).collect()
    ]
    assert counts == [0, 0, 1, 0]
    assert [
        row[0] for row in secret_scan.find_secrets(docs).select("spans.kind").collect()
    ] == [["hex"], [], [], []]


@pytest.mark.parametrize(
    ("encoding", "length"),
    [("hex", 40), ("base32", 32), ("base62", 24), ("base64", 200)],
)
def test_p_values_of_random_tokens_are_approximately_uniform(spark, encoding, length):
    p_values_sql = randomness.randomness_tests_sql(
        "text", literal(randomness.ALPHABETS[encoding])
    )
    tokens = create_documents_df(spark, random_tokens(encoding, length, 1500))
    p_values = np.array([row[0] for row in tokens.selectExpr(p_values_sql).collect()])
    assert (p_values < 0.05).mean(0) == pytest.approx([0.05] * 4, abs=0.035)
    assert (p_values < 0.5).mean(0) == pytest.approx([0.5] * 4, abs=0.17)


def test_flags_random_tokens_but_not_identifiers(spark):
    rng = random.Random(1)
    keys = [
        token
        for encoding in ("upper_hex", "base32", "base62", "base64url")
        for token in random_tokens(encoding, 40, 50)
    ]
    parts = "get user Account Manager Http Request Handler Factory test Config 2024 Service".split()
    identifiers = ["".join(rng.choices(parts, k=6)) for _ in range(300)] + [
        "/".join(parts),
        "_".join(parts),
    ]
    patterns = [
        randomness.ALPHABETS["base62"],
        "aZ3" * 12,
        generate_text(5000, 1),
        "internationalisations",
        "1" * 22,
    ]
    docs = create_documents_df(
        spark, (f"a {token} b" for token in keys + identifiers + patterns)
    )
    detected = extract_span_values(secret_scan.find_secrets(docs), by_rule=False)
    assert sum(
        spans == [("random", key)] for key, spans in zip(keys, detected, strict=False)
    ) >= 0.97 * len(keys)
    assert not any(detected[len(keys) :])


def test_fdr_threshold_increases_only_for_stratum_with_excess_low_p_values(spark):
    uniform_rows = [
        (stratum, (n + 0.5) / 5000)
        for stratum in ("short", "long")
        for n in range(5000)
    ]
    low_p_rows = [("short", 0.01 * n / 5000) for n in range(5000)]
    candidates = create_df(
        spark, uniform_rows + low_p_rows, "stratum string, p_value double"
    ).selectExpr("struct(array(struct(stratum, p_value)) AS tokens) AS spans")
    thresholds = secret_scan.compute_fdr_thresholds(candidates)
    false_positives, true_positives = (
        sum(p >= thresholds["short"] for stratum, p in rows if stratum == "short")
        for rows in (low_p_rows, uniform_rows)
    )
    assert (
        thresholds["long"] < 1e-4
        and false_positives <= 0.05 * (false_positives + true_positives)
        and true_positives > 4900
    )


def test_heavily_duplicated_document_does_not_change_detected_spans(spark):
    # The keys are synthetic test data.
    texts = [f"a {key} b" for key in random_tokens("base62", 40, 1000)]
    docs = create_documents_df(spark, texts)
    duplicated_doc = (
        secret_scan.scan_candidates(docs)
        .filter("spans.tokens[0].p_value BETWEEN 0.15 AND 0.2")
        .orderBy("doc_id")
        .first()
    )
    baseline = extract_span_values(secret_scan.find_secrets(docs), by_rule=False)
    assert baseline[duplicated_doc.doc_id] and sum(map(len, baseline)) >= 990
    for duplicates in (
        [duplicated_doc.text] * 500,
        [" " * indent + duplicated_doc.text for indent in range(500)],
    ):
        detected = extract_span_values(
            secret_scan.find_secrets(create_documents_df(spark, texts + duplicates)),
            by_rule=False,
        )
        assert sum(map(len, detected)) == sum(map(len, baseline)) + 500
        assert detected == baseline + [baseline[duplicated_doc.doc_id]] * 500


def test_key_in_url_is_redacted_including_word_like_affix(spark):
    # The key and URL are synthetic test data.
    text = "example.com/reset-link/qzv-Tu2Izg8MuS1v8fdTzBc7z9Wru6KmE9AJ_vDR/confirm"
    redacted_df = secret_scan.find_secrets(create_documents_df(spark, [text])).select(
        redact(mask="#")
    )
    assert redacted_df.first()[0] == "example.com/reset-link/#/confirm"


@pytest.mark.parametrize(
    ("encoding", "place"),
    [
        ("base62", "😀 example.com/v1/api-keys/{} b"),
        ("base62", "/srv/my_app/backup-{}/latest/"),
        ("base62", "https://example.com/account/settings/keys/{}/rotate"),
        ("base64url", "https://example.com/reset-link/{}/confirm"),
        ("base64", "stored as signing_key_{} here"),
    ],
)
def test_detects_complete_keys_in_urls_paths_and_identifiers(spark, encoding, place):
    # The keys, URLs and paths are synthetic test data.
    keys = random_tokens(encoding, 40, 200)
    non_secrets = [
        "example.com/blog/how-to-bake-bread-in-10-steps",
        "src/main/my_app/AccountManagerFactoryTest",
    ]
    docs = create_documents_df(
        spark,
        (
            place.format(token)
            for token in [*keys, *non_secrets, "8302957461039485726104"]
        ),
    )
    detected = extract_span_values(secret_scan.find_secrets(docs), by_rule=False)
    assert sum(
        spans == [("random", key)] for key, spans in zip(keys, detected, strict=False)
    ) >= 0.97 * len(keys)
    assert not any(detected[len(keys) :])


def test_email_prefilter_does_not_drop_pattern_matches(spark):
    # The addresses are synthetic test data.
    at_variants = ["@", " @ ", "[at]", " (AT) ", " at ", " At ", " aT ", " AT "]
    dot_variants = [".", "[dot]", " (Dot) ", " dot ", " Dot ", " DOT "]
    texts = [f"jane{at}example{dot}com" for at in at_variants for dot in dot_variants]
    (rule,) = (rule for rule in pii.CANDIDATE_RULES if rule.kind == "email")
    candidates = (
        create_documents_df(spark, texts)
        .selectExpr("text", f"{matches(rule)}.value")
        .collect()
    )
    assert [text for text, values in candidates if values != [text]] == []


def test_detects_obfuscated_emails_regardless_of_surrounding_text(spark, model):
    # The addresses are synthetic test data.
    cases = [("contact {}", "jane at example.com"), ("{}", "Jane At Example Dot Com")]
    for suffix in ("", f" {generate_text(30, 1)} (aside)"):
        spans_df = pii.find_personal_data(
            create_documents_df(
                spark, (template.format(value) + suffix for template, value in cases)
            ),
            model,
        )
        assert extract_span_values(spans_df, by_rule=False) == [
            [("email", value)] for _, value in cases
        ]
