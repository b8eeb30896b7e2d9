import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, generate_text
from tripmart.llm import mixing
from tripmart.sources.scratch import materialize

CLEAN_DOC_IDS = range(300)
SHORT, JUNK, COPY, NEAR_COPY, LEAK = range(300, 305)
QUESTION = generate_text(5000, 40)


def with_document_metadata(docs):
    enriched_df = docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text")}
    )
    return enriched_df.select(*corpus_pipeline.DOCUMENT_COLUMNS)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a corpus with a test case for each stage; half the clean documents share one source."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, generate_text(n, 200 if n else 3000), "hot" if n % 2 else f"s{n % 10}")
        for n in CLEAN_DOC_IDS
    ]
    rows += [
        (SHORT, generate_text(SHORT, 20), "s0"),
        (JUNK, generate_text(JUNK, 200).replace(" ", " | "), "s0"),
        (COPY, generate_text(7, 200), "s0"),
        (NEAR_COPY, f"{generate_text(0, 3000)} postscript", "s0"),
        (LEAK, f"{generate_text(LEAK, 200)} {QUESTION}", "s0"),
    ]
    tables = {
        "documents": with_document_metadata(make_documents_df(spark, rows)),
        "benchmark": make_documents_df(spark, [(1, QUESTION)], "item_id"),
        "labels": spark.range(120).selectExpr(
            "id AS doc_id", "1 AS quality", "0 AS toxic"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def iter_stage_outputs(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(spark, corpora.with_conflicting_columns(docs), data_dir)
        )
        yield docs


def test_each_stage_removes_only_expected_documents(spark, data_dir):
    outputs = list(
        iter_stage_outputs(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        )
    )
    assert {tuple(docs.columns) for docs in outputs[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    ids = [sorted(row.doc_id for row in docs.collect()) for docs in outputs]
    assert ids[:3] == [
        [*CLEAN_DOC_IDS, COPY, NEAR_COPY, LEAK],
        [*CLEAN_DOC_IDS, LEAK],
        [*CLEAN_DOC_IDS],
    ]
    assert ids[3] == ids[4]
    sharded = outputs[-1].collect()
    source_counts = Counter(row.source for row in sharded)
    assert 85 <= source_counts.pop("hot") <= 90 and set(source_counts.values()) == {30}
    assert {row.shard for row in sharded} == set(range(16))

    mixed_df = mixing.interleave(
        outputs[2], mixing.tempered_weights(outputs[2])
    ).filter("in_mix")
    expected_order = [row.doc_id for row in mixed_df.orderBy("position").collect()]
    merged = sorted(sharded, key=lambda row: row.mix_order)
    assert [row.doc_id for row in merged] == expected_order
    for shard, count in Counter(row.shard for row in merged).items():
        assert [row.position for row in merged if row.shard == shard] == list(
            range(count)
        )


def test_pipeline_handles_edge_case_rows(spark, data_dir, tmp_path):
    for name in ("benchmark", "labels"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    with_document_metadata(
        make_documents_df(spark, corpora.edge_case_rows())
    ).write.parquet(f"{tmp_path}/documents.parquet")
    shard_dir = str(tmp_path / "shards")
    corpus_pipeline.build_shards(spark, str(tmp_path), shard_dir)
    id_counts = Counter(row.doc_id for row in spark.read.parquet(shard_dir).collect())
    assert id_counts == {905: 1, 908: 1, 909: 2, -5: 1, None: 2}


def test_pipeline_handles_empty_corpus(spark, data_dir):
    outputs = iter_stage_outputs(
        spark, with_document_metadata(make_documents_df(spark, [])), data_dir
    )
    assert [docs.count() for docs in outputs] == [0] * 5


def test_mixing_shuffles_text_once_for_scheduling_and_once_for_sorting(
    spark, data_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = session.read.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.mix_sources(session, docs, data_dir).explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert sum("text#" in columns for columns in exchange_inputs) == 2
