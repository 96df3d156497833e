"""The whole pipeline on small tables with one case for each stage."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from odflow.session import fresh_dir
from tests.llm.conftest import prose

# Names that the stages use for columns of their own.
CLASHING = ("failed_id", "copy_id", "found_in", "row", "reach", "severity", "toxic", "kept", "cluster", "size", "print", "m", "item_id")


def _stored(spark, documents, labels, benchmark) -> str:
    folder = fresh_dir(spark, "test-corpus")
    for name, table in (("documents", documents), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, odd_documents):
    # Invented insults mark the toxic documents.
    texts = {i: prose(120, i) + (f" grumbel{'fabcd'[i % 5]}" if i % 4 == 0 else "") for i in range(1000, 1200)}
    item = prose(30, 77)
    texts[2001] = prose(200, 2001)
    texts[2002] = texts[2001]
    texts[2003] = prose(300, 2003) + " " + item.upper() + " " + prose(300, 2004)
    texts[2004] = "buy now " * 100
    texts[2005] = prose(5000, 2005)
    planted = spark.createDataFrame([(i, t, "en", f"src{i % 3}") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    documents = odd_documents.unionByName(planted, allowMissingColumns=True)
    documents = reduce(lambda d, c: d.withColumn(c, F.lit(1)), CLASHING, documents)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1000, 1150)] + [(None, 1), (1151, None)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, item), (2, None), (None, "")], "item_id long, text string")
    return documents, labels, benchmark


def test_each_stage_takes_out_its_cases(spark, tables):
    documents, labels, benchmark = tables
    packed = corpus_pipeline.run(spark, _stored(spark, *tables))
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect() if r.doc_id is not None and r.doc_id >= 1000}
    assert left == {i for i in range(1000, 1200) if i % 4} | {2001, 2005}


def test_stages_keep_the_columns_of_documents(spark, tables):
    folder = _stored(spark, *tables)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, tables[0], folder).columns == tables[0].columns, name


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, _stored(spark, *[t.limit(0) for t in tables])).count() == 0
