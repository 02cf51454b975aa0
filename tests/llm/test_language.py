import random

from toxlake.llm.language import learn_filters, with_language

SOUNDS = {"aa": ["ba", "do", "ki", "lu"], "bb": ["sch", "ung", "ein", "öt"], "cc": ["eau", "oux", "été", "ne"]}


def text(lang, seed, n=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    train = [(k, text(lang, k), lang, "x") for k in range(60) for lang in SOUNDS] + [(0, None, "aa", "x"), (0, "zz", None, "x")]
    filters = learn_filters(spark.createDataFrame(train, "doc_id long, text string, lang string, score string"))
    assert filters.languages == sorted(SOUNDS)
    tests = [(f"{lang}{k}", text(lang, 1000 + k).upper() if k % 2 else text(lang, 1000 + k)) for k in range(40) for lang in SOUNDS]
    odd = [(None, None), ("empty", ""), ("digits", "123 456 !"), ("letter", "q"), ("long", text("bb", 5, 400_000))]
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in with_language(spark.createDataFrame(tests + odd, "doc_id string, text string"), filters).collect()}
    assert sum(found[i][0] == i[:2] for i, _ in tests) >= 0.99 * len(tests)
    assert found[None] == found["empty"] == found["digits"] == ("und", 0.0)
    assert found["letter"][0] in SOUNDS and found["long"][0] == "bb"
    assert all(0 <= score <= 1 for _, score in found.values())


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    filters = learn_filters(none)
    assert [r["lang_pred"] for r in with_language(spark.createDataFrame([(1, "text")], "doc_id long, text string"), filters).collect()] == ["und"]
    assert with_language(none, filters).count() == 0
