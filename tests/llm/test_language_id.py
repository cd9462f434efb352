import random

from orderlake.llm import language_id
from tests.llm.rows import by_id, documents, with_clashing_columns

SYLLABLES = {"aa": ["the", "ing", "tion", "er", "wh"], "bb": ["sch", "ung", "keit", "ein", "ü"], "cc": ["eau", "oi", "é", "que", "ment"]}


def text_in(language, rng, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(5)
    rows = [(i, text_in(language, rng), language) for i, language in enumerate(list(SYLLABLES) * 60)]
    rows += [(1000, None, "aa"), (1001, "text without a language", None)]
    model = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(model.languages) == ["aa", "bb", "cc"]

    new = {i: text_in(language, rng, 20) for i, language in enumerate(list(SYLLABLES) * 20)}
    odd = {900: None, 901: "", 902: "12 34 !?", 903: "é", 904: "漢字", 905: text_in("bb", rng, 300_000)}
    found = by_id(language_id.identify(with_clashing_columns(documents(spark, new | odd), "lang_pred", "score"), model))
    right = sum(found[i]["lang_pred"] == list(SYLLABLES)[i % 3] for i in new)
    assert right >= 0.98 * len(new)
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert found[903]["lang_pred"] in SYLLABLES and found[904]["lang_pred"] in SYLLABLES
    assert found[905]["lang_pred"] == "bb"
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_symbols_beyond_the_basic_plane_are_no_letters():
    has_letter = lambda text: any(letter for _, letter in language_id._grams(text))
    assert not has_letter("😀 🎉🎉")
    assert has_letter("𠀀") and has_letter("😀 a")


def test_nothing_to_learn_from(spark):
    model = language_id.learn(documents(spark, {1: "some text"}).where("false"))
    assert by_id(language_id.identify(documents(spark, {1: "some text"}), model))[1]["lang_pred"] == "und"
    assert language_id.identify(documents(spark, {}), model).count() == 0


def test_ngrams_do_not_depend_on_how_a_long_text_is_cut(monkeypatch):
    text = "Abcd efgh ijklm " * 50
    whole = sorted(set(g for grams, _ in language_id._grams(text) for g in grams.tolist()))
    monkeypatch.setattr(language_id, "CHUNK", 37)
    cut = set(g for grams, _ in language_id._grams(text) for g in grams.tolist())
    assert set(whole) - cut == set()
