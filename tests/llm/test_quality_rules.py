import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from toxlake.llm import quality_rules
from toxlake.session import freeze


def measures(text):
    """The same measures, counted plainly."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_match_plain_counts(spark, prose):
    texts = [None, "", " ", "\n\n", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x\x0b y\x0cz\r\nx", "é ö ß # <b>", "one\ntwo\none\n \none",
             " ".join(prose(1, 400, 12)), "\n".join(prose(2, 300, 9)), "𝄞 clef 𝄞 clef 𝄞 clef", "a b c"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: tuple(r["measures"]) for r in quality_rules.with_text_measures(rows).collect()}
    assert found == {i: measures(t) for i, t in enumerate(texts)}


def test_thresholds_adapt_to_each_source(spark, prose):
    """Tables full of symbols are normal in one source and junk in the other."""
    rows = []
    for k in range(500):
        words = prose(k, 80)
        rows.append((k, " ".join(words), "en", "prose", None))
        rows.append((1000 + k, " | ".join(words), None, "tables", "x"))
    rows += [(5000 + k, " ".join(w + "###" for w in prose(k, 80)), "en", "prose", None) for k in range(10)]
    rows += [(6000, None, "en", "prose", None), (6001, "too short", None, None, None), (6002, " ".join(prose(3, 90)), "xx", "new", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, measure string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judged(quality_rules.with_text_measures(docs)).collect()}
    assert len(kept) == len(rows)
    assert all(kept[k] for k in range(500)) and all(kept[1000 + k] for k in range(500)) and kept[6002]
    assert not any(kept[5000 + k] for k in range(10)) and not kept[6000] and not kept[6001]


@pytest.mark.parametrize("size", [5, 199, 200, 1000])
def test_verdicts_do_not_depend_on_the_size_of_a_source(spark, prose, size):
    """Tables beside a much larger source of plain text, and a few texts that are junk even among tables."""
    rows = [(k, " ".join(prose(k, 60)), "en", "prose") for k in range(1500)]
    rows += [(10_000 + k, " | ".join(prose(k, 60)), "en", "tables") for k in range(size)]
    rows += [(20_000, " ".join("#" * 9 + w for w in prose(1, 60)), "en", "tables")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("fence", F.lit("clash"))
    dropped = {r["doc_id"] for r in quality_rules.judged(quality_rules.with_text_measures(docs)).where("NOT kept").collect()}
    assert dropped == {20_000}


def test_sketch_quantiles_are_within_the_relative_error(spark, prose):
    rows = [(k, " ".join(w * (1 + k % 7) for w in prose(k, 60)), "en", "s") for k in range(300)]
    measured = freeze(quality_rules.with_text_measures(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    fence = quality_rules.fences(quality_rules.quantile_sketches(measured)).first()["fence"]["word_length"]
    exact = sorted(r[0] for r in measured.selectExpr("measures.word_chars / measures.n_words").collect())
    q1, q3 = exact[74], exact[224]
    low, high = q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
    assert abs(fence["low"] - low) < 0.1 * q3 and abs(fence["high"] - high) < 0.1 * q3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_rules.judged(quality_rules.with_text_measures(docs)).count() == 0
