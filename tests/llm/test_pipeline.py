"""The whole corpus pipeline on made-up documents, stage by stage."""

import random

import corpus_pipeline


def test_each_stage_does_its_work(spark, tmp_path):
    chance = random.Random(4)
    words = {"en": "the of and to in is that was for it with as his on be at by had not are but from or have".split(),
             "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an werden".split()}

    def prose(lang, n):
        return " ".join(chance.choice(words[lang]) + chance.choice(["", "", "e", "n", "s"]) for _ in range(n))

    rows = [(i, prose(lang, 150), lang) for i, lang in enumerate(["en", "de"] * 20)]
    question = " ".join(f"{w}{i}" for i, w in enumerate(["which", "river", "crosses", "both", "old", "towns", "near", "the", "northern", "border", "today"])) + "? The answer11 is12 Sava13."
    rows += [(100, rows[0][1], "en"), (101, prose("en", 80) + " " + question + " " + prose("en", 80), "en"), (102, "12 34 %", None), (103, None, None),
             (104, prose("en", 150) + " write to jo@example.org", None)]
    docs = spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r.doc_id: r.text for r in docs.collect()}
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept = {r.doc_id: r.text for r in docs.collect()}
        gone[name] = left.keys() - kept.keys()
        changed = {i for i in kept if kept[i] != left[i]}
        assert changed == ({104} if name == "personal_data" else set())
        left = kept
    assert gone == {"language": {102, 103}, "near_duplicates": {100}, "decontamination": {101}, "personal_data": set()}
    assert "<email>" in left[104] and "jo@" not in left[104]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left)
