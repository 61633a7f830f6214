"""The corpus pipeline on odd rows; all texts are made up for the tests."""

import random
import tempfile

import pytest

import corpus_pipeline
from cellgauge.llm.common import number_bits, rows_kept, rows_numbered

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, hits string, kept string, toxic string, band string, _row string"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(n))


def documents(texts):
    return [(doc_id, text, "en", "web", *[f"own {i}"] * 6) for i, (doc_id, text) in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = [(i, prose(i) + (" vileword" if i % 3 == 0 else "")) for i in range(90)]
    texts += [(None, prose(1000)), (None, prose(1001)), (None, prose(1002) + " vileword"), (500, prose(1003)), (500, prose(1004)), (500, prose(1003)), (None, None), (501, "")]
    texts += [(502, f"{prose(1005)} {prose(2000, 12)} {prose(1006)}")]
    spark.createDataFrame(documents(texts), SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(2000, 12)), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_judge_every_row_by_itself(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema
        docs = corpus_pipeline.staged(kept, name)
        left[name] = sorted((r.text or "", r.doc_id or 0) for r in docs.collect())
    toxic = {text for text, _ in left["toxicity"]}
    assert not any("vileword" in t for t in toxic) and len(left["toxicity"]) == 99 - 31
    assert {prose(1000), prose(1001)} < toxic and [t for t, _ in left["toxicity"]].count(prose(1003)) == 2
    assert "" not in {t for t, _ in left["quality_rules"]}
    assert [t for t, _ in left["near_duplicates"]].count(prose(1003)) == 1 and (prose(1004), 500) in left["near_duplicates"]
    assert not any(prose(2000, 12) in t for t, _ in left["decontamination"])
    assert len(left["decontamination"]) == len(left["near_duplicates"]) - 1


def test_pipeline_runs_whole_and_on_empty_tables(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.filter("piece = 0").count() == 64 and packed.agg({"length": "max"}).first()[0] <= 1024
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_rows_are_found_by_the_bits_of_their_numbers(spark):
    rows = spark.createDataFrame([(n, "own") for n in (-65, -64, -1, 0, 1, 63, 64, 2**62, None, 1)], "n long, block string")
    wanted = spark.createDataFrame([(n,) for n in (-65, -1, 1, 63, 2**62, 2**62, 5, None)], "n long")
    assert sorted(r.n for r in rows_numbered(rows, "n", number_bits(wanted)).collect()) == [-65, -1, 1, 1, 63, 2**62]


def test_many_kept_rows_need_no_shuffle_of_the_texts(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text", "'en' AS lang", "'web' AS source")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")
    try:
        kept = rows_kept(docs, lambda rows: rows.filter("text % 3 > 0"))
        assert kept.count() == 13_333 and "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
