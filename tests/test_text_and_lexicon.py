"""Tokens, stems and lexicon parsing."""

from brute import parse_lexicon, stems, tokenize
from fixtures import lexicon_lines
from pyspark.sql import functions as F

from crumbwise.functions.text import tokens, tokens_or_empty
from crumbwise.operators import features as feat
from crumbwise.sources.lexicon import lexicon_exceptions, lexicon_lemmas, load_lexicon

ODD_TEXTS = [
    "Show-case café men's a_b 4K TV x 12 über",
    "Home &amp; Kitchen",
    "  Books > Performing Arts > Television, Film & Radio: _____*  ",
    "show-case",
    "home kitchen",
    "İstanbul ＴＶ Ｋ KELVINK",  # full-width letters and a Kelvin sign
    "naïve café x",  # a combining accent inside a word
    "​",
    "",
    "N/A",
    "a\tb\tcd  ef>gh",
]


def test_tokens_match_the_rule(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS] + [(None,)], "t string")
    got = {r.t: r.tok for r in df.select("t", tokens(F.col("t")).alias("tok")).collect()}
    for text in ODD_TEXTS:
        assert got[text] == tokenize(text), text
    assert got[None] is None
    assert got["Show-case café men's a_b 4K TV x 12 über"] == ["show", "case", "men", "4k", "tv", "12"]
    assert got["Home &amp; Kitchen"] == ["home", "amp", "kitchen"]


def test_tokens_or_empty_never_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("x",)], "t string")
    assert [r.tok for r in df.select(tokens_or_empty(F.col("t")).alias("tok")).collect()] == [[], [], [], []]


def test_stems_of_basic_cases(spark):
    lexicon = load_lexicon(lexicon_lines(spark))
    texts = spark.createDataFrame([("home kitchen",), ("show-case",), ("Books Kitchens arts zzz",)], "text string")
    got = {r.text: sorted(r.stems) for r in feat.text_stems(feat.distinct_texts(texts, "text"), lexicon)
           .groupBy("text").agg(F.collect_list("stem").alias("stems")).collect()}
    assert got["home kitchen"] == ["home", "kitchen"]
    assert got["show-case"] == ["case", "show"]
    assert got["Books Kitchens arts zzz"] == ["art", "arts", "book", "kitchen"]


def test_exceptions_skip_rules_and_every_pos_counts(spark):
    extra = [
        ("index.verb", 1, "run v 1 0 1 0 00000000"),
        ("index.verb", 2, "press v 1 0 1 0 00000000"),
        ("index.adj", 1, "big a 1 0 1 0 00000000"),
        ("index.adj", 2, "light s 1 0 1 0 00000000\r"),
        ("index.adj", 3, "light s 1 0 1 0 00000000\r"),
        ("index.adj", 4, ""),
        ("verb.exc", 1, "ran run"),
        ("adj.exc", 1, "lighter light light"),
        ("noun.exc", 1, "presses press"),
    ]
    lines = lexicon_lines(spark, nouns=["press", "glass", "bench", "man", "party", "light"], extra=extra)
    assert sorted(tuple(r) for r in lexicon_exceptions(lines).collect()) == [
        ("lighter", "a", "light"), ("presses", "n", "press"), ("ran", "v", "run")]
    assert ("light", "a") in [tuple(r) for r in lexicon_lemmas(lines).collect()]
    lexicon = load_lexicon(lines)
    words = "ran running presses pressing glasses benches men parties lighter bigger lights runs"
    texts = spark.createDataFrame([(words,)], "text string")
    got = sorted(r.stem for r in feat.text_stems(feat.distinct_texts(texts, "text"), lexicon).collect()
                 if r.stem is not None)
    brute_lex = parse_lexicon([(r.file_name, r.line) for r in lines.collect()])
    assert got == sorted(stems(words, brute_lex))


def test_stems_match_brute_force_on_crumbs(spark):
    from conftest import data_dir

    d = data_dir("sf0.001")
    lines = spark.read.parquet(f"{d}/lexicon_lines.parquet")
    brute_lex = parse_lexicon([(r.file_name, r.line) for r in lines.collect()])
    texts = feat.distinct_texts(spark.read.parquet(f"{d}/crumbs.parquet"))
    got = {r.text: sorted(r.stems) for r in feat.text_stems(texts, load_lexicon(lines))
           .groupBy("text").agg(F.collect_list("stem").alias("stems")).collect()}
    assert len(got) > 1000
    for text, st in got.items():
        assert st == sorted(stems(text, brute_lex)), text
