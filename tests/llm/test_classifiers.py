import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    SYLLABLES,
    documents,
    outcome,
    generate_overlapping_rows,
    random_text,
)
from tillmark.llm import queries
from tillmark.llm.additive_model import fit_additive_model
from tillmark.llm.folding import fold
from tillmark.llm.labels import held_out, training_sample
from tillmark.llm.lexicon import SEED_LEXICON, term_rates
from tillmark.llm.quality_classifier import fit_quality_model, score_quality
from tillmark.llm.text_features import FEATURES, extract_text_features
from tillmark.llm.toxicity import fit_lexicon, score_toxicity

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLASSIFIERS = [(fit_quality_model, score_quality), (fit_lexicon, score_toxicity)]


def held_out_f1(spark, data_dir, scores, label_col):
    eval_df = scores.filter("held_out").join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    confusion = Counter(map(tuple, eval_df.select(label_col, "predicted").collect()))
    minority = 1 if label_col == "toxic" else 0
    return (
        2
        * confusion[minority, minority]
        / (2 * confusion[minority, minority] + confusion[0, 1] + confusion[1, 0])
    )


def test_quality_f1_on_held_out_documents(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    assert held_out_f1(spark, medium_dir, scores, "quality") > 0.95


def test_toxicity_f1_on_held_out_documents(spark, large_dir):
    assert (
        held_out_f1(
            spark, large_dir, queries.toxicity_scores(spark, large_dir), "toxic"
        )
        > 0.95
    )


def test_training_excludes_held_out_labels(spark, small_dir):
    train_df = queries.training_labels(spark, small_dir)
    assert train_df.count() and not train_df.filter(held_out()).count()


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_scores_depend_only_on_text(spark, fit, score):
    rows = generate_overlapping_rows()
    docs = documents(spark, rows).withColumn("score", F.lit("replaced"))
    label_rows = [(n, n % 2, int(n % 7 == 0)) for n in range(90)] + [
        (None, 1, 1),
        (95, None, None),
    ]
    scored = outcome(
        score(docs, fit(docs, spark.createDataFrame(label_rows, LABELS_SCHEMA))),
        "text",
        "score",
    )
    assert scored.total() == len(rows) and all(0 <= value <= 1 for _, value in scored)
    assert len({(text or "", value) for text, value in scored}) == len(
        {t or "" for _, t in rows}
    )


@pytest.mark.parametrize("classifier, verdict", list(zip(CLASSIFIERS, (1, 0))))
def test_model_fit_without_labels_accepts_ordinary_text(spark, classifier, verdict):
    (fit, score), empty_df = classifier, documents(spark, [])
    model = fit(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert not outcome(score(empty_df, model), "score")
    scored = score(documents(spark, [(1, None), (2, "a quiet day")]), model)
    assert outcome(scored, "predicted") == {(verdict,): 2}


def test_training_sample_is_bounded_and_skips_ambiguous_labels(spark):
    docs = documents(spark, [(n, "text") for n in [*range(900), 0]])
    label_rows = [(n, 1, 0) for n in range(1000)] + [
        (1, 0, 0),
        (2, 1, 0),
        (3, None, 0),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    full_sample = training_sample(docs, labels, "quality", 5000)
    assert sorted(row.doc_id for row in full_sample.collect()) == list(range(2, 900))
    assert training_sample(docs, labels, "quality", 50).count() == 50


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(0).random((3000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def accuracy(pairs):
        model = fit_additive_model(features[:2000], labels[:2000], pairs=pairs)
        return np.mean((model.probability(features[2000:]) > 0.5) == labels[2000:])

    assert accuracy(pairs=0) < 0.6 and accuracy(pairs=1) > 0.95


def test_extracts_features_from_short_and_null_text():
    features, null_features = extract_text_features(
        pa.array(["The the cat 42!\nx\nx", None])
    )
    assert not null_features.any()
    assert dict(zip(FEATURES, features)) == pytest.approx(
        dict.fromkeys(FEATURES, 0)
        | {
            "log_words": np.log(7),
            "log_words_per_line": np.log(3),
            "mean_word_length": 14 / 6,
        }
        | {
            "short_word_share": 1,
            "stop_word_share": 2 / 6,
            "distinct_word_share": 4 / 6,
        }
        | {
            "top_word_share": 1 / 6,
            "echo_word_share": 2 / 6,
            "repeated_line_share": 1 / 3,
        }
        | {"capital_share": 1 / 19, "digit_share": 2 / 19, "exclamation_share": 1 / 19}
    )


# The insults and obfuscated spellings below are synthetic test data.
@pytest.mark.parametrize(
    "text, found",
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t, id!ot and idiot$$$", ["idiot"]),
        ("іdіоt", ["idiot"]),
        ("ｉｄｉ​ｏｔ", ["idiot"]),
        ("$tup1dest 1o$er", ["stupid*", "loser"]),
        ("go\n  away", ["go away"]),
        ("closer idiotic 10537 stupi d", []),
        ("an idiot-proof lid", []),
        ("idiot proof, you idiot", ["idiot"]),
    ],
)
def test_matches_obfuscated_terms_except_in_allowlisted_phrases(text, found):
    terms = ["idiot", "stupid*", "loser", "go away"]
    assert [
        terms[index] for index in next(term_rates([text], terms, ["idiot proof"]))
    ] == found


def test_folding_preserves_accents_and_is_idempotent():
    folded = fold("Año, ano: Straße 12 l33t")
    assert folded == " año ano strasse 2 ieet " == fold(folded)


def test_term_rate_decreases_with_text_length():
    short_rates, long_rates = term_rates(
        ["bad" + " w" * 99, "bad" + " w" * 399], ["bad"], []
    )
    assert (short_rates, long_rates) == ({0: 1.0}, {0: 0.5})


def test_lexicon_learns_stem_and_ignores_words_from_duplicated_text(spark):
    rng = random.Random(0)
    # "zark" is a placeholder for a slur that is not in the seed lexicon.
    duplicate_text = f"{random_text(rng, 50)} harmless idiot idiot"
    toxic = [f"{random_text(rng, 60)} zark{suffix}" for suffix in SYLLABLES] + [
        duplicate_text
    ] * 30
    texts = toxic + [random_text(rng, 60) for _ in range(200)]
    labels = spark.createDataFrame(
        [(n, 1, int(n < len(toxic))) for n in range(len(texts))], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(documents(spark, list(enumerate(texts))), labels)
    unseen_rows = [
        (1, f"{random_text(rng, 40)} Z4RKING"),
        (2, f"{random_text(rng, 40)} harmless"),
    ]
    scored = score_toxicity(documents(spark, unseen_rows), lexicon)
    assert set(outcome(scored, "doc_id", "predicted", "terms")) == {
        (1, 1, ("zark*",)),
        (2, 0, ()),
    }


# Synthetic stems used as placeholders for slurs that are not in the seed lexicon.
SLURS = ["zark", "quux", "wheb"]


def fit_on_slurs(spark, extra_toxic_texts, **options):
    rng = random.Random(1)
    toxic = [
        f"{random_text(rng, 60)} {slur}{suffix}"
        for slur in SLURS
        for suffix in SYLLABLES
    ] + extra_toxic_texts
    texts = toxic + [random_text(rng, 60) for _ in range(200)]
    labels = spark.createDataFrame(
        [(n, 1, int(n < len(toxic))) for n in range(len(texts))], LABELS_SCHEMA
    )
    return fit_lexicon(documents(spark, list(enumerate(texts))), labels, **options)


def make_long_toxic_text():
    """Build a synthetic toxic text with 2,000 benign words that appear in no other text."""
    rng = random.Random(2)
    return " ".join(
        ["".join(rng.choices(SYLLABLES, k=6)) for _ in range(2000)] + ["idiot"]
    )


def learned_terms(lexicon):
    return set(lexicon.weights) - set(SEED_LEXICON.weights)


def test_heavily_duplicated_long_toxic_text_counts_once(spark):
    lexicon = fit_on_slurs(spark, [make_long_toxic_text()] * 121)
    assert learned_terms(lexicon) == {f"{slur}*" for slur in SLURS}
    assert lexicon == fit_on_slurs(spark, [make_long_toxic_text()])


def test_learns_slurs_despite_near_duplicates_of_long_toxic_text(spark):
    base_text = make_long_toxic_text().removesuffix("idiot")
    lexicon = fit_on_slurs(spark, [f"{base_text} {n}" for n in range(121)])
    assert learned_terms(lexicon) >= {f"{slur}*" for slur in SLURS}


def test_term_search_continues_after_block_with_no_gain(spark):
    # This stem ranks first because it has many variants, although it occurs in only one text.
    distractor_text = " ".join(
        f"hymn{chr(code_point)}" for code_point in range(0x4E00, 0x4E40)
    )
    lexicon = fit_on_slurs(spark, [distractor_text], block_terms=1)
    assert learned_terms(lexicon) == {f"{slur}*" for slur in SLURS}
