"""Tests that the automaton matches edit distance and the model separates abuse from quotation. Insults are synthetic."""

import random
from functools import cache

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm import automaton, queries, toxicity
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import create_df

LABELS = "doc_id bigint, label int"


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def distance_to_term(term: str, word: str) -> int:
    if term.endswith(automaton.STEM_MARK):
        return min(
            edit_distance(term[:-1], word[:length]) for length in range(len(word) + 1)
        )
    return edit_distance(term, word)


def predict_toxicity(spark, model, texts) -> list[bool]:
    return [
        row.score >= 0.5
        for row in toxicity.score(create_documents_df(spark, texts), model).collect()
    ]


@given(
    st.dictionaries(
        st.from_regex("[abé]{1,5}-?", fullmatch=True), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abéx", max_size=7), max_size=12),
)
def test_automaton_matches_exactly_the_terms_within_max_edit_distance(max_edits, words):
    lexicon = automaton.LexiconAutomaton(max_edits.items())
    for word in words:
        distances = [
            (term_id, distance_to_term(term, word), max_edits[term])
            for term_id, term in enumerate(max_edits)
        ]
        assert list(lexicon.match(word)) == [
            (term_id, edits) for term_id, edits, limit in distances if edits <= limit
        ]


def test_state_cache_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr(automaton, "MAX_STATES", 3)
    lexicon = automaton.LexiconAutomaton([("gruntle", 2)])
    assert [lexicon.match(word) for word in ("grnutle", "gruntle", "grumble!")] == [
        ((0, 2),),
        ((0, 0),),
        (),
    ]


def test_held_out_accuracy(spark, larger_dir):
    scored_df = queries.toxicity_scores(spark, larger_dir).join(
        queries.read(spark, larger_dir, "labels"), "doc_id"
    )
    accuracy = dict(
        scored_df.filter("held_out")
        .groupBy("toxic")
        .agg(F.expr("avg(int(predicted = toxic))"))
        .collect()
    )
    assert accuracy[0] >= 0.98 and accuracy[1] >= 0.75


def test_context_separates_quotation_from_abuse_without_any_labels(spark):
    model = toxicity.fit(create_documents_df(spark, []), create_df(spark, [], LABELS))
    abusive = [
        "You idiot.",
        "what a stupid MORON",
        "you are a stup1d imbecille",
        "Shut up, you b*tch",
        "you're an id!ot",
    ]
    benign = [
        'The sign read "stupid moron" in red.',
        "Alex called them a stupid moron, the report says.",
        "> you stupid idiot\nPlease stay polite.",
        "The word “idiot” comes from Greek.",
        "You are not stupid.",
        "You pitch the next batch lower and closer.",
        "",
        None,
    ]
    assert predict_toxicity(spark, model, abusive + benign) == [True] * len(abusive) + [
        False
    ] * len(benign)


def test_learned_terms_match_misspellings_but_not_similar_or_cooccurring_benign_words(
    spark,
):
    rng = random.Random(1)
    insults = [
        "snorglewump",
        "blathkin",
        *(f"krizz{suffix}" for suffix in "a ok ul em in".split()),
    ]
    toxic = [
        f"{generate_text(40, n)} {' '.join(rng.sample(insults, 3))}" for n in range(80)
    ]
    toxic += [
        f"orchard lantern pebble snorglewump blathkin krizza {n}" for n in range(20)
    ]
    benign = [
        generate_text(40, n) + " blathkit" * (n % 9 == 0) for n in range(100, 900)
    ]
    model = toxicity.fit(
        create_documents_df(spark, toxic + benign),
        create_df(spark, [(n, int(n < 100)) for n in range(900)], LABELS),
    )
    cases = {
        "snorglewump blathkin": True,
        "snorgelwump blathkinn": True,
        "krizzox krizzy": True,
        "blathkit blathkit": False,
        "orchard lantern pebble": False,
    }
    assert predict_toxicity(
        spark, model, [f"{generate_text(30, 0)} {phrase}" for phrase in cases]
    ) == list(cases.values())
    assert predict_toxicity(
        spark, model, [generate_text(50_000, 0) + " snorglewump blathkin krizza"]
    ) == [True]
