"""The whole pipeline over small tables with odd rows and columns that operators would like to use."""

from pathlib import Path

import numpy as np
import pytest

ROOT = str(Path(__file__).resolve().parents[2])
CLASHING = ["keep", "quality_score", "n_lines", "n_dropped", "leak", "benchmark_leak", "place", "component_id", "n_chars", "column 4"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: prose, a copy, near copies, repeated lines, a leak, blanks, nulls and a very long text."""
    rng = np.random.default_rng(9)
    words = [f"{a}{b}" for a in ("lap", "tire", "fuel", "rain", "pit") for b in ("ing", "ed", "s", "less", "")]
    prose = lambda n: " ".join(rng.choice(words, n)) + "."
    first, item, line = prose(120), prose(30), "this line stands in several of the texts"
    texts = [first, first, first.upper(), f"{line}\n{prose(80)}", f"{line}\n{prose(80)}", prose(40) + " " + item + " " + prose(40), None, None, "", " \n ", prose(60_000)]
    rows = [(i, t, *[f"{c}{i}" for c in CLASHING[:8]], 1, "mine") for i, t in enumerate(texts)] + [(None, prose(50), *["x"] * 8, 1, "mine")]
    path = tmp_path_factory.mktemp("corpus")
    columns = ", ".join(["doc_id long", "text string", *[f"`{c}` string" for c in CLASHING[:8]], "n_chars long", "`column 4` string"])
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (3, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), texts, item


def test_stages_keep_columns_and_take_effect(spark, folder, monkeypatch):
    monkeypatch.syspath_prepend(ROOT)
    import corpus_pipeline

    path, texts, item = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.schema.names == ["doc_id", "text", *CLASHING]
    # a copy loses its only line to the first document, and stands for all texts that are blank by then
    kept = docs.collect()
    got = {r.doc_id: r for r in kept}
    assert set(got) == {None, 0, 1, 3, 4, 5, 10} and len(kept) == 7
    for i, row in got.items():
        assert row.n_chars == (None if row.text is None else len(row.text)) and row["column 4"] == "mine"
        assert i is None or [row[c] for c in CLASHING[:8]] == [f"{c}{i}" for c in CLASHING[:8]]
    assert got[1].text == "" and got[0].text == texts[0] and got[10].text == texts[10]
    assert got[3].text == texts[3] and got[4].text == texts[4].split("\n")[1] and item not in got[5].text


def test_run_packs_what_the_stages_keep(spark, folder, monkeypatch, tmp_path):
    monkeypatch.syspath_prepend(ROOT)
    import corpus_pipeline

    path, *_ = folder
    pieces = corpus_pipeline.run(spark, path).collect()
    assert {p.doc_id for p in pieces} == {None, 0, 1, 3, 4, 5, 10}
    assert sum(p.length for p in pieces if p.doc_id == 10) == next(p.doc_tokens for p in pieces if p.doc_id == 10)
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{path}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
