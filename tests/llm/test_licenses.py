import random
import textwrap

from orderlake.llm import licenses
from tests.llm.rows import documents, with_clashing_columns


def test_finds_held_out_notices_and_no_others(spark):
    rng = random.Random(3)
    prose = lambda n=12: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    docs = documents(spark, {i: prose() + "\n" + prose() for i in range(300)} | {900: None, 901: "", 902: "\n \n"})
    classifier = licenses.learn(docs)
    notices = [(family, text) for family, texts in licenses.TEMPLATES.items() for text in texts]
    texts = {i: f"{prose()}\n\n{prose(3)} {text.upper()} {prose(2)}\n{prose()}" for i, (_, text) in enumerate(notices)}
    plain = {100: "My driving license was released under the bridge.", 101: "The general public liked version 3.", 102: None, 103: "", 104: prose(50_000)}
    found = licenses.find_licenses(with_clashing_columns(documents(spark, texts | plain), "family", "paragraph"), classifier).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(i, 2, f) for i, (f, _) in enumerate(notices)}
    assert all(0 < r["probability"] <= 1 and r["similarity"] >= licenses.MIN_SIMILARITY for r in found)


def test_finds_wrapped_notices(spark):
    rng = random.Random(3)
    prose = lambda n=12: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    classifier = licenses.learn(documents(spark, {i: prose() + "\n" + prose() for i in range(300)}))
    for family, texts in licenses.TEMPLATES.items():
        for text in texts:
            for width in (40, 72):
                wrapped = textwrap.wrap(text, width)
                found = classifier.scan("\n".join([prose(), *wrapped, prose(), "", prose()]))
                assert [x[:2] for x in found] == [(1, family)], (found, wrapped)
    assert [x[:2] for x in classifier.scan("Released under the MIT License.\nReleased under the BSD License.")] == [(0, "mit"), (1, "bsd")]


def test_empty_table(spark):
    empty = documents(spark, {})
    assert licenses.find_licenses(empty, licenses.learn(empty)).count() == 0
