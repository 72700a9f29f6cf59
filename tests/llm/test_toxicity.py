"""Test the conditional random field against brute force, and toxicity scores on held-out labels."""

from itertools import product

import numpy as np
import pytest

from pacegrid.llm import crf, jobs, toxicity
from pacegrid.operators.relational import create_local_df
from tests.llm.helpers import DOCS_SCHEMA, prose, read_parquet_rows
from tests.support import sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Fictional insults to embed in synthetic text.
INSULTS = ["grobnak", "grobnitz", "skrell", "vxöllq"]


@pytest.mark.parametrize("length", [1, 2, 7, 8])
def test_marginals_loss_and_gradient_match_brute_force(length):
    rng = np.random.default_rng(length)
    chain = crf.Chain(
        rng.integers(0, 4, length),
        rng.integers(0, 5, (2, 4)),
        np.arange(length) % 5 == 0,
    )
    params = rng.normal(size=11)
    true_tags = rng.integers(0, 2, length)
    paths = np.array(list(product([0, 1], repeat=length)))

    def unpack_weights(values):
        return crf.CrfWeights(values[:5], values[5:].reshape(3, 2))

    def score_path(tags, values):
        emissions = values[:5][chain.features].sum(axis=0)[chain.words]
        previous_tags = np.where(chain.is_first, crf.START, np.roll(tags, 1))
        return (
            emissions @ tags
            + unpack_weights(values).transitions[previous_tags, tags].sum()
        )

    def compute_loss(values):
        return np.log(
            sum(np.exp(score_path(path, values)) for path in paths)
        ) - score_path(true_tags, values)

    potentials = np.exp([score_path(path, params) for path in paths])
    assert np.allclose(
        crf.inside_marginals(chain, unpack_weights(params)),
        potentials @ paths / potentials.sum(),
    )
    loss, gradient = crf.negative_log_likelihood(
        chain, true_tags, unpack_weights(params)
    )
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-5
        for step in np.eye(11) * 1e-5
    ]
    assert np.isclose(loss, compute_loss(params))
    assert np.allclose(
        np.r_[gradient.features, gradient.transitions.ravel()],
        numerical_gradient,
        atol=1e-6,
    )


def test_recall_and_false_positive_rate_on_held_out_labels(spark, sample_tables):
    labels = dict(read_parquet_rows(sample_tables, "labels", "doc_id", "toxic"))
    rows = sorted_rows(
        jobs.toxicity_scores(spark, sample_tables),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for *_, score, predicted in rows
    )
    held_out_pairs = [
        (labels[i], predicted)
        for i, held_out, _, predicted in rows
        if held_out and i in labels
    ]
    assert held_out_pairs.count((1, 1)) >= 0.8 * sum(
        label for label, _ in held_out_pairs
    )
    assert held_out_pairs.count((0, 1)) <= 0.02 * len(held_out_pairs)


@pytest.fixture(scope="module")
def model(spark):
    """Train on document-level labels. A third of the texts are near-duplicates of one toxic text."""
    examples = [(prose(n, 60), 0) for n in range(300)]
    examples += [
        (f"{prose(-n, 30)} {INSULTS[n % 4]}, {prose(n + 999, 30)}", 1)
        for n in range(300, 400)
    ]
    examples += [(f"{prose(5000, 150)} skrell {n}", 1) for n in range(200)]
    examples += [(None, 1), ("", 0), (prose(6000, 9), None)]
    docs_df = create_local_df(
        spark,
        [(n, text) for n, (text, _) in enumerate(examples)] + [(None, "x")],
        DOCS_SCHEMA,
    )
    labels = [(n, label) for n, (_, label) in enumerate(examples)] + [
        (None, 1),
        (10**6, 1),
        (0, 0),
    ]
    return toxicity.train(
        docs_df.selectExpr("*", "1 as toxic"),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def test_spans_cover_toxic_words(spark, model):
    long_text = prose(7000, 150_000)
    texts = [
        "é😀 ba GROBNAK ce, (vxöllq)!",
        f"{long_text} skrell ba",
        long_text,
        prose(5000, 150),
    ]
    scored_df = toxicity.score_toxicity(
        create_local_df(spark, enumerate(texts), DOCS_SCHEMA), model
    )
    actual = [
        (score >= 0.7, [text[span["start"] : span["end"]] for span in spans])
        for _, text, score, spans in sorted_rows(scored_df)
    ]
    assert actual == [
        (True, ["GROBNAK", "vxöllq"]),
        (True, ["skrell"]),
        (False, []),
        (False, []),
    ]


def test_handles_nulls_duplicates_and_column_name_collisions(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "ba skrell"),
        (4, "ba skrell"),
        (None, "ba skrell"),
    ]
    docs_df = create_local_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "'x' as score", "5 as _tagged"
    )
    scored_rows = sorted_rows(
        toxicity.score_toxicity(docs_df, model), "doc_id", "_tagged", "score", "spans"
    )
    non_toxic = scored_rows[0][1:]
    toxic = scored_rows[-1][1:]
    assert [row[1:] for row in scored_rows] == [non_toxic] * 3 + [toxic] * 3
    assert (
        non_toxic[0] == 5
        and non_toxic[1] < 0.1
        and non_toxic[2] == []
        and toxic[1] > 0.7
    )


def test_tagger_learns_from_labeled_spans(spark):
    rows = [
        (f"ba {INSULTS[0]} {prose(n, 9)}", [{"start": 4, "end": 6}]) for n in range(30)
    ]
    rows += [(prose(1, 20), None), (None, [])]
    schema = "text string, spans array<struct<start: int, end: int>>"
    tagger = toxicity.fit_tagger(create_local_df(spark, rows, schema))
    scored_df = toxicity.score_toxicity(
        create_local_df(spark, [(1, "ce di grobnak fo")], DOCS_SCHEMA), tagger
    )
    assert [(span["start"], span["end"]) for span in scored_df.first()["spans"]] == [
        (6, 13)
    ]


def test_texts_sharing_a_doc_id_count_as_one_training_example(spark):
    rows = [(n, prose(n, 40)) for n in range(200)]
    rows += [(n, f"{prose(n, 40)} skrell") for n in range(200, 240)]
    rows += [(240, f"{prose(n, 40)} harmless") for n in range(1000, 1120)]
    labels_df = create_local_df(
        spark, [(n, int(n >= 200)) for n in range(241)], LABELS_SCHEMA
    )
    model = toxicity.train(create_local_df(spark, rows, DOCS_SCHEMA), labels_df)
    unseen_df = create_local_df(
        spark, [(1, "ba skrell"), (2, "ba harmless")], DOCS_SCHEMA
    )
    toxic_df = toxicity.score_toxicity(unseen_df, model).filter("score >= 0.7")
    assert sorted_rows(toxic_df, "doc_id") == [(1,)]


def test_empty_input(spark):
    empty_df = create_local_df(spark, [], DOCS_SCHEMA)
    model = toxicity.train(empty_df, create_local_df(spark, [], LABELS_SCHEMA))
    assert toxicity.score_toxicity(empty_df, model).collect() == []
    assert (
        toxicity.score_toxicity(
            create_local_df(spark, [(1, "skrell")], DOCS_SCHEMA), model
        )
        .first()
        .score
        < 0.1
    )
