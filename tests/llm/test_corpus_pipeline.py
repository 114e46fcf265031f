import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    apply_random_edits,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write clean texts (ids 0-299), low-quality texts (300-399) and later-stage cases (400+)."""
    rng = random.Random(9)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: (prose if n < 300 else junk)(rng, rng.randrange(100, 300))
        for n in range(400)
    }
    texts |= {
        400: prose(rng, 8),
        401: texts[1],
        402: apply_random_edits(rng, texts[2], 1),
        403: f"{prose(rng, 150)} {' '.join(split_words(texts[3])[10:70])}",
        404: prose(rng, 20_000),
    }
    rows = [(n, text, None, "web", len(text)) for n, text in texts.items()]
    rows += [rows[5], (405, None, None, None, None), (406, "", "en", None, 0)]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    label_rows = [(n, int(n < 300 or n >= 400)) for n in range(0, 405, 2)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir), texts


def test_each_stage_removes_expected_content(spark, planted, tmp_path):
    corpus_dir, texts = planted
    docs, retained_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, with_conflicting_columns(docs), corpus_dir).write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.schema == spark.createDataFrame([], SCHEMA).schema
        retained_ids[name] = sorted(row.doc_id for row in docs.collect())

    clean_ids = list(range(300))
    assert [n for n in retained_ids["quality_classifier"] if n < 400] == sorted(
        [*clean_ids, 5]
    )
    assert retained_ids["quality_rules"] == sorted([*clean_ids, 5, 401, 402, 403, 404])
    assert (
        retained_ids["jaccard_join"]
        == retained_ids["substring_dedup"]
        == [*clean_ids, 403, 404]
    )
    for row in docs.collect():
        expected_words = split_words(texts[row.doc_id])[
            : 150 if row.doc_id == 403 else None
        ]
        assert split_words(row.text) == expected_words
        assert (row.lang, row.source, row.n_chars) == (None, "web", len(row.text))


def test_pipeline_packs_retained_documents(spark, planted):
    packed = corpus_pipeline.run(spark, planted[0])
    assert {row.doc_id for row in packed.collect()} == {*range(300), 403, 404}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_null_rows(spark, planted, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), planted[0]).collect() == []
    row_count = stage(
        spark, spark.createDataFrame([(None,) * 5] * 2, SCHEMA), planted[0]
    ).count()
    assert row_count == (0 if name == "quality_rules" else 2)
