import zlib

import numpy as np
import pytest

from starsift.llm import quality_model, queries
from starsift.llm.byte_network import ByteNetwork, train
from starsift.sources.frames import create_local_dataframe, read_table, table_path
from tests.compare import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    make_random_text,
    read_sample_column,
    read_sample_texts,
    with_extra_columns,
)
from tests.rows import values


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return index_by_key(queries.quality_scores(spark, sample_dir), "doc_id")


def test_achieves_high_per_class_recall_on_held_out_documents(scores, sample_dir):
    assert scores.keys() == read_sample_texts(sample_dir).keys()
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    labels = {
        doc_id: label
        for doc_id, label in read_sample_column(
            sample_dir, "labels", "doc_id", "quality"
        ).items()
        if scores[doc_id]["held_out"]
    }
    for expected in (0, 1):
        assert (
            np.mean(
                [
                    scores[doc_id]["predicted"] == expected
                    for doc_id, label in labels.items()
                    if label == expected
                ]
            )
            >= 0.9
        )


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, sample_dir, scores, tmp_path
):
    flipped_label_sql = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_sql
    ).write.parquet(table_path(tmp_path, "labels"))
    read_table(spark, sample_dir, "documents").select("doc_id", "text").repartition(
        3
    ).write.parquet(table_path(tmp_path, "documents"))
    assert (
        index_by_key(queries.quality_scores(spark, str(tmp_path)), "doc_id") == scores
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(0, 0.2, param.shape) for param in ByteNetwork.untrained(rng))
    )
    texts = [make_random_text(100, 1).encode(), b"again and " * 40, b""]
    labels = np.array([1, 0, 1])

    def compute_loss(model):
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.vdot(gradient, step), rel=0.02
        )


def test_detects_corrupt_span_at_any_offset_in_long_text():
    clean_texts = [
        make_random_text(20 + 40 * (seed % 9), seed).encode() for seed in range(60)
    ]
    network = train(
        clean_texts + [text[:50] + b"$$$$" + text[50:] for text in clean_texts],
        [1] * 60 + [0] * 60,
        300,
        0,
    )
    long_text = make_random_text(30_000, 99).encode()
    corrupt_texts = [
        long_text[:offset] + b"$$$$" + long_text[offset:]
        for offset in (0, 254, 65_534, 131_000, len(long_text))
    ]
    clean_score, *corrupt_scores = network.probabilities([long_text, *corrupt_texts])
    assert clean_score > 0.7 > max(corrupt_scores)


def test_training_sample_respects_size_limits_and_ignores_invalid_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality_model,
        "train",
        lambda texts, labels, steps, seed: sorted(zip(texts, labels)),
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (4, "d"),
            (None, "e"),
            (5, "long" * 100),
        ],
    )
    labels_df = create_local_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (5, 1), (9, 1)],
        "doc_id int, quality int",
    )
    assert quality_model.fit(
        with_extra_columns(docs_df, "label", "lot"), labels_df, max_bytes=1600
    ) == [(b"", 0), (b"a", 1)]
    corpus_df = documents(spark, ["ten bytes!"] * 100)
    positive_labels_df = spark.range(100).selectExpr("id AS doc_id", "1 AS quality")
    assert [
        len(quality_model.fit(corpus_df, positive_labels_df, **limit_kwargs))
        for limit_kwargs in ({"max_rows": 7}, {"max_bytes": 205})
    ] == [7, 20]


def test_model_fit_without_labels_accepts_all_edge_case_rows(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
    )
    network = quality_model.fit(
        docs_df, create_local_dataframe(spark, [], "doc_id int, quality int")
    )
    assert values(quality_model.score(docs_df, network), "score") == pytest.approx(
        [0.8808] * 2 * len(EDGE_CASE_TEXTS), abs=1e-4
    )
    assert quality_model.score(docs_df.limit(0), network).isEmpty()
