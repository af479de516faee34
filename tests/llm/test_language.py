"""Language labels: held-out accuracy, mixed texts, scripts and a plain Viterbi."""

import itertools

import numpy as np

from tickframe.llm.language import SWITCH, LanguageModel, detect, document_languages, fit, words_of
from tickframe.llm.shared import documents


def test_held_out_accuracy(spark, sf_mid):
    rows = document_languages(spark, sf_mid).join(documents(spark, sf_mid), "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97


def test_mixed_text_scripts_and_odd_rows(spark, docs):
    # Made-up lines in three languages.
    english, german, russian = "the house stands near the old river and the mill", "das haus steht nahe dem alten fluss und der mühle", "дом стоит рядом со старой рекой и мельницей"
    learn = docs([(1, english), (2, german), (3, russian), (4, None), (5, "no language")])
    langs = {1: "en", 2: "de", 3: "ru", 4: "en"}
    table = spark.createDataFrame([(r.text, langs.get(r.doc_id)) for r in learn.collect()], "text string, lang string")
    texts = [english, german + " . " + english, "река", None, "", "123 !", "漢字", english.upper() + " " + russian, "x" * 100_000, "the old " * 30_000]
    got = [r.found for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").coalesce(1).select("i", detect("text", fit(table)).alias("found")).sort("i").collect()]
    assert [g.lang for g in got[:6]] == ["en", "de", "ru", "und", "und", "und"]
    assert [(s.first, s.words, s.lang) for s in got[1].spans] == [(0, 10, "de"), (10, 10, "en")]
    assert got[6].lang in ("en", "de", "ru") and [s.lang for s in got[7].spans] == ["en", "ru"]
    assert got[9].lang == "en" and all(0 <= g.score <= 1 for g in got)
    assert fit(table.limit(0)).languages == []
    assert spark.createDataFrame([("a",)], "text string").select(detect("text", fit(table.limit(0))).lang.alias("lang")).first().lang == "und"


def test_viterbi_against_all_paths():
    rng = np.random.default_rng(2)
    model = LanguageModel(["a", "b", "c"], {}, np.zeros((1, 3)), {})
    scores, sizes = rng.normal(0, 12, (40, 3)).astype(np.float32), np.array([6, 0, 1, 7, 4])
    numbers = rng.integers(0, 40, sizes.sum())
    labels, end = model.label(scores, numbers, sizes), 0
    for size in sizes.tolist():
        own, end = numbers[end:end + size], end + size
        value = lambda path: sum(scores[n, p] for n, p in zip(own, path, strict=True)) - SWITCH * sum(a != b for a, b in itertools.pairwise(path))
        if size:
            assert np.isclose(value(labels[end - size:end]), max(map(value, itertools.product(range(3), repeat=size))), atol=1e-3)


def test_signs_are_no_letters():
    assert words_of("½ ① 12 x² _ ٣") == ["x"]
    assert words_of("Größe, straße naïve") == ["größe", "straße", "naïve"]


def test_more_languages_than_a_byte_holds():
    """Each made-up language has one word of its own."""
    n = 300
    scores = np.full((n, n), -50, np.float32)
    np.fill_diagonal(scores, 0)
    model = LanguageModel([str(i) for i in range(n)], {}, np.zeros((1, n), np.float32), {})
    assert model.label(scores, np.repeat(np.arange(n), 3), np.full(n, 3)).tolist() == np.repeat(np.arange(n), 3).tolist()
