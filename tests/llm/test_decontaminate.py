import re

from pyspark.sql import functions as F

from toxlake.llm import decontaminate


def plain(docs, items, size=13):
    """Word by word, as a check."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for doc, text in docs:
        w, hit, met = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(size, len(p))
            windows = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if p else set()
            for i in range(len(w) - n + 1):
                if n and tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    met.add(item)
        out.append((doc, len(w), len(hit), tuple(sorted(met)), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def found(marked):
    return sorted(((r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"])), r["contaminated"]) for r in marked.collect()), key=str)


def example(prose):
    passage, other = prose("p", 30), prose("q", 18)
    items = [(1, " ".join(passage)), (2, " ".join(other)), (3, "Short ITEM"), (4, None), (5, " -- "), (6, " ".join(passage[:15])), (2, " ".join(other))]
    long = prose("long", 900)
    docs = [(1, " ".join(prose(1, 40) + passage + prose(2, 40))), (2, ", ".join(passage).upper()), (3, " ".join(passage[:12])),
            (4, " ".join(long[:400] + other[2:16] + long[400:])), (5, None), (6, ""), (7, "a short-item here, Short Item"),
            (8, " ".join(passage[:13] + passage[:13])), (9, "Été " + " ".join(passage[5:20]) + " été"), (2, ", ".join(passage).upper()),
            (None, " ".join(other))]
    return docs, items


def test_hits_match_a_plain_scan(spark, prose, monkeypatch):
    docs, items = example(prose)
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert found(decontaminate.with_contamination(*frames)) == plain(docs, items)
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 7)  # a benchmark of several blocks
    assert found(decontaminate.with_contamination(*frames)) == plain(docs, items)


def test_passages_are_cut_out(spark, prose):
    docs, items = example(prose)
    marked = decontaminate.with_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    cut = {r["doc_id"]: r["text"] for r in decontaminate.without_passages(marked).collect()}
    assert cut[1].split() == prose(1, 40) + prose(2, 40)
    assert cut[3] == docs[2][1] and cut[5] is None and cut[7] == "a  here, "
    again = [(k, v) for k, v in cut.items()]
    assert all(n == 0 for _, _, n, _, _ in plain(again, items))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words", 7)], "doc_id long, text string, n_hit int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert found(decontaminate.with_contamination(docs, none)) == [(1, 2, 0, (), False)]
    assert decontaminate.with_contamination(docs.where("false"), none).count() == 0


def test_equal_hashes_of_other_words_are_no_hit(spark, monkeypatch):
    """With a hash that all windows share, only equal words count."""
    monkeypatch.setattr(decontaminate, "_window_hashes", lambda hashes, length: F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - length + 1, F.lit(0))), lambda _: F.lit(7).cast("long")))
    docs = spark.createDataFrame([(1, "a b c d x"), (2, "x y z"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(10, "b c d"), (11, "q r s")], "item_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontaminate.with_contamination(docs, items, 3).collect()}
    assert got == {1: (3, [10]), 2: (0, []), 3: (0, [])}
