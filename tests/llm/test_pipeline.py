"""The corpus pipeline on a small invented corpus with known faults, and on odd tables."""

import os
import random

from made_up import words

import corpus_pipeline

SYLLABLES = {"en": "the of ba ke lo mi nu", "de": "der und sch wrt pfu zug ock"}


def test_each_stage_removes_its_fault(spark, tmp_path):
    rng = random.Random(9)

    def text(lang="en", n=120):
        return " ".join(w if rng.random() < 0.8 else SYLLABLES[lang].split()[0] for w in words(rng, SYLLABLES[lang], n).split())

    rows = [(i, text(lang), lang) for i in range(60) for lang in [rng.choice(list(SYLLABLES))]]
    item = words(rng, "ti vo ra se", 20) + ". " + words(rng, "ti vo ra se", 4) + "."
    faulty = [(100, "too short", "en"), (101, None, None), (102, "7 8 " * 5 + " ".join(map(str, range(100))), "en"),
              (103, rows[0][1], "en"), (104, rows[1][1] + " more", "en"), (105, text() + " " + item + " " + text(), "en")]
    docs = spark.createDataFrame([(*r, "s", 1) for r in [*rows, *faulty, rows[2], (None, text(), None)]],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "token_ids", "token_ends"]
    assert sorted(str(r.doc_id) for r in found.collect()) == sorted(str(i) for i in [*range(60), None])


def test_unlearned_languages_go_and_clean_documents_stay(spark):
    unlearned = [  # Italian and Portuguese, made up for the test
        "La storia della villa è lunga: per molti secoli il fiume portava le barche fino alla piazza del mercato, dove la gente "
        "comprava pesce, frutta e formaggi. Nel pomeriggio i bambini giocavano vicino alla fontana, mentre i nonni parlavano "
        "della guerra e del tempo che passa. Oggi la villa è un museo e il giardino resta aperto per tutti i visitatori.",
        "A cidade fica na margem do rio e tem uma longa história ligada ao mar. Os navios partiam de manhã para terras distantes "
        "e voltavam com tecidos e notícias de outros povos. Hoje os moradores gostam de passear pelas ruas antigas, beber um café "
        "na praça e ouvir música à noite. Muitas pessoas trabalham longe, mas não esquecem o cheiro do pão quente de casa."]
    clean = corpus_pipeline.pass_quality_rules(spark, spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")), "")
    added = spark.createDataFrame([(-1 - i, t, None, "s", 1) for i, t in enumerate(unlearned)], "doc_id long, text string, lang string, source string, n_chars long")
    added = corpus_pipeline.pass_quality_rules(spark, added, "")
    assert added.count() == 2
    found = corpus_pipeline.know_language(spark, clean.select(added.columns).union(added), "")
    assert found.where("doc_id < 0").count() == 0
    assert found.count() == clean.count()


def test_rows_are_judged_by_their_own_texts(spark, tmp_path):
    rng = random.Random(10)
    clean = [words(rng, SYLLABLES["en"], 90) + " the" * 20 for _ in range(6)]
    clean = [" ".join(rng.sample(t.split(), len(t.split()))) for t in clean]
    item = words(rng, "ti vo ra se", 20) + ". " + words(rng, "ti vo ra se", 4) + "."
    rows = [(1, clean[0], "en"), (1, f"{clean[1]} {item}", "en"), (1, clean[2], "en"), (1, "too short", "en"), (None, clean[3], "en"),
            (None, f"{clean[4]} {item}", "en"), (None, None, None), (2, clean[5], None)]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted([clean[0], clean[2], clean[3], clean[5]])


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_odd_tables(spark):
    found = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert found.where("size(token_ids) = 0").count() == 0 < found.count()
