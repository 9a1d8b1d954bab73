"""Every operator and pipeline stage gives a defined result on odd rows and on empty tables."""

import corpus_pipeline
import pytest
from fleetstream.llm import (decontamination, exact_dedup, jobs, licenses, mixing, page_text, quality, simhash, token_files,
                             toxicity)
from fleetstream.session import run_folder
from tests.llm import cases


def _tokens(docs):
    path = run_folder(docs.sparkSession, "test-tokens")
    token_files.write_tokens(docs, jobs.tokenizer_file(), path)
    return token_files.read_tokens(docs.sparkSession, path)


def _index(docs):
    return exact_dedup.deduplicate(docs, "odd_" + run_folder(docs.sparkSession, "i")[-12:])


def _labels(docs):
    return cases.labels(docs.sparkSession, [(3, 1, 0), (4, 0, 1), (4, 1, None), (None, 1, 1), (7, None, 0)])


ONE_ROW_EACH = {
    "toxicity": lambda docs: toxicity.toxicity_scores(docs, _labels(docs)),
    "quality": lambda docs: quality.quality_scores(docs, _labels(docs)),
    "simhash": simhash.near_duplicates,
    "tokens": _tokens,
    "mix": mixing.mix_sources,
    "exact": _index,
    "page text": lambda docs: page_text.page_texts(docs, "doc_id", "text"),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_odd_rows_keep_one_row_each(spark, name):
    docs = cases.odd_documents(spark)
    out = ONE_ROW_EACH[name](docs)
    assert sorted(str(r[0]) for r in out.select(out.columns[0]).collect()) == sorted(
        str(r[0]) for r in docs.select("doc_id").collect())
    assert ONE_ROW_EACH[name](docs.limit(0)).count() == 0


def test_searches_find_nothing_in_odd_rows(spark):
    docs = cases.odd_documents(spark)
    tests = spark.createDataFrame([(1, None), (2, ""), (3, "too short"), (None, cases.ODD[-2])], "item_id int, text string")
    found = decontamination.find_overlaps(docs, tests).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(10, None)]
    assert decontamination.find_overlaps(docs, tests.limit(0)).count() == 0
    assert licenses.find_licenses(docs).count() == 0
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_stages_run_on_odd_and_empty_input(spark, tmp_path):
    docs = cases.odd_documents(spark)
    _labels(docs).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "no such words " * 9)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for given in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, given, str(tmp_path))
            assert out.count() <= 3 * given.count(), name
            if name != "tokens":
                assert out.columns == docs.columns, name
