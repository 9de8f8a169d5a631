"""The whole corpus pipeline on a small corpus made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(n))


def write(spark, folder, docs, items):
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    item = made_up(5000, 30)
    clean = [(i, made_up(i)) for i in range(60)]
    docs = clean + [(7, clean[7][1])] * 2  # rows that repeat
    docs += [(100, clean[3][1]), (101, clean[4][1] + " end")]  # copies
    docs += [(200, made_up(200) + "\n" + item + "\n" + made_up(201))]  # a benchmark item
    docs += [(300, None), (301, ""), (302, "too short")]
    data = write(spark, tmp_path, docs, [(1, item), (2, made_up(5001, 30))])
    pieces = corpus_pipeline.run(spark, data).select("doc_id", "start", "length", "doc_tokens").collect()
    assert {r.doc_id for r in pieces} == {i for i, _ in clean}
    for i, _ in clean:
        own = [r for r in pieces if r.doc_id == i]
        assert sum(r.length for r in own) == own[0].doc_tokens


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [(1, "an item")])).count() == 0
