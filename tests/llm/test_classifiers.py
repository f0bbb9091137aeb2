"""Test the language and quality classifiers on held-out text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bunchwatch.llm import byte_network, jobs
from bunchwatch.llm.language import fit_language_model, identify_languages
from bunchwatch.llm.quality_model import fit_quality_model, score_quality
from bunchwatch.llm.ragged import Ragged
from bunchwatch.llm.samples import sample_labelled_docs
from tests.builders import make_df
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_low_quality_text,
    generate_prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, generate_prose(n, 8, lang), lang)
        for n, lang in enumerate(["north", "south", "east"] * 30)
    ]
    rows += [
        (100, None, "north"),
        (101, "", "south"),
        (102, "text", None),
        (None, "x", "north"),
    ]
    return fit_language_model(
        make_df(spark, rows + rows[:5], f"{DOCS_SCHEMA}, lang string"), steps=150
    )


@pytest.fixture(scope="module")
def network(spark):
    texts = [
        generate_low_quality_text(n // 4) if n % 4 == 0 else generate_prose(n, 10)
        for n in range(160)
    ] + [None, ""]
    labels = [(n, int(n % 4 > 0)) for n in range(162)] + [
        (3, 1),
        (5, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_model(
        make_docs_df(spark, texts), make_df(spark, labels, LABELS_SCHEMA), steps=150
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = jobs.read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions = jobs.language_id(spark, sample_dir).join(labels, "doc_id").toPandas()
    assert len(predictions) == labels.count() and predictions.score.between(0, 1).all()
    held_out = predictions[predictions.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
    assert held_out.accepted.mean() >= 0.99


def test_language_scores_are_calibrated_on_single_words(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").where(jobs.held_out())
    single_words = docs.selectExpr(
        "lang", "explode(slice(split(text, ' '), 1, 20)) AS text"
    )
    predictions = identify_languages(
        single_words, jobs.train_language_model(spark, sample_dir)
    ).toPandas()
    is_correct = predictions.lang_pred == predictions.lang
    assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[predictions.accepted].mean()
        > is_correct[~predictions.accepted].mean() + 0.3
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, languages):
    texts = [
        None,
        "",
        "123 !? 🙂",
        "́",
        "καλημέρα κόσμε αυτό είναι ελληνικά",
        generate_prose("new", 2),
    ]
    predictions = to_sorted_rows(
        identify_languages(make_docs_df(spark, texts), languages).drop("text")
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0.0, False)] * 4
    assert predictions[4][1] in languages.languages and not predictions[4][3]
    assert predictions[5][1] == "north" and predictions[5][3]


def test_models_do_not_truncate_long_texts(spark, languages, network):
    texts = [
        generate_prose(0, 200) + f" {suffix}" * 2000
        for suffix in (generate_prose(1, 10, "south"), generate_low_quality_text(0))
    ]
    docs = make_docs_df(spark, texts)
    assert (
        identify_languages(docs, languages).orderBy("doc_id").first().lang_pred
        == "south"
    )
    assert to_sorted_rows(score_quality(docs, network).select("doc_id", "predicted"))[
        1
    ] == (1, 0)


def test_handles_edge_case_rows_and_column_name_collisions(spark, languages, network):
    docs = make_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], DOCS_SCHEMA)
    docs = docs.withColumns(
        {"score": F.lit("old"), "lang_pred": F.lit(1), "predicted": F.lit("")}
    )
    for result in (identify_languages(docs, languages), score_quality(docs, network)):
        rows = to_sorted_rows(result.select("text", "score"))
        assert len(rows) == docs.count() and all(0 <= score <= 1 for _, score in rows)
        assert [row[1] for row in rows[::2]] == pytest.approx(
            [row[1] for row in rows[1::2]]
        )


def test_models_without_training_data_accept_text(spark):
    empty_df = make_df(spark, [], f"{DOCS_SCHEMA}, lang string")
    docs = make_docs_df(spark, ["Some words"])
    language_model = fit_language_model(empty_df)
    quality_model = fit_quality_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert identify_languages(docs, language_model).first()[2:] == ("und", 0.0, True)
    assert score_quality(docs, quality_model).first()[2:] == (0.5, 1)
    assert (
        score_quality(
            identify_languages(empty_df, language_model), quality_model
        ).collect()
        == []
    )


def test_models_trained_on_one_class_predict_that_class(spark):
    docs = make_docs_df(spark, ["Some words", "More words"]).withColumn(
        "lang", F.lit("only")
    )
    quality_model = fit_quality_model(
        docs, make_df(spark, [(0, 0), (1, 0)], LABELS_SCHEMA)
    )
    assert score_quality(docs, quality_model).first().score == pytest.approx(
        0.25, abs=0.01
    )
    language_model = fit_language_model(docs, steps=5)
    assert identify_languages(docs, language_model).first()[3:] == ("only", 1, True)


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    labels = jobs.read_table(spark, sample_dir, "labels")
    held_out = jobs.quality_scores(spark, sample_dir).where("held_out")
    predictions = held_out.join(labels, "doc_id").toPandas()
    assert (predictions.predicted == (predictions.score >= 0.5)).all()
    assert predictions.predicted[predictions.quality == 1].mean() >= 0.99
    assert predictions.predicted[predictions.quality == 0].mean() <= 0.15


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_docs_df(spark, [generate_prose(n, 20) for n in range(100)])
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    first, second = (
        sample_labelled_docs(docs.repartition(n), labels, 30, 50) for n in (1, 5)
    )
    assert first == second
    assert [len(text) for text in first["text"].to_pylist()] == [50] * 30


def test_chunks_cover_every_byte_window():
    sizes = range(600)
    starts = byte_network.chunk_starts(
        Ragged.of_bytes(pa.array(["x" * size for size in sizes]))
    )
    for size, row in zip(sizes, starts.rows(), strict=True):
        covered = {
            start + offset for start in row for offset in range(byte_network.STRIDE)
        }
        assert covered >= set(range(size - byte_network.WIDTH + 1))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in byte_network.init_network(rng)]
    network = byte_network.ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = Ragged.of_bytes(
        pa.array([generate_prose(0, 1), generate_low_quality_text(2, 8)])
    )
    labels = np.array([1, 0])

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return np.logaddexp(
            0, byte_network.predict_logits(perturbed, texts) * (1 - 2 * labels)
        ).mean()

    chunks = byte_network.split_into_chunks(texts).values[:, None]
    for name, gradient in (
        byte_network.loss_gradient(network, chunks, labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        finite_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert finite_difference == pytest.approx((gradient * step).sum(), rel=1e-3)
