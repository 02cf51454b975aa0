"""Phrases against a count of all n-grams in plain Python."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from toxlake.llm import phrases


def by_hand(docs, longest, least, top):
    f, total = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    f[lang, tuple(words[i:i + size])] += 1
    candidates = {key: n for key, n in f.items() if len(key[1]) > 1 and n >= least}
    out = {}
    for (lang, p), a in candidates.items():
        held = any(lang == other and len(q) > len(p) and 100 * n >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for (other, q), n in candidates.items())
        if not held:
            cuts = [(1_000_000 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, total[lang], -score) for lang, found in out.items()
            for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}


def texts(seed, n):
    rng = random.Random(seed)
    words = ["New", "new", "york", "City", "é", "É", "ß", "ab", "x", "the", "of", "-", " ", "a b"]
    gaps = [" "] * 9 + ["  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", " ; ", "\u0085"]
    for _ in range(n):
        yield rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60)))


def test_phrases_match_counts_by_hand(spark):
    docs = [*texts(3, 150), ("en", None), ("en", ""), (None, " . "), *[("en", "New York city never sleeps")] * 12]
    frame = spark.createDataFrame(docs, "lang string, text string").withColumn("words", F.lit("clash")).repartition(5)
    for longest, least, top in ((3, 10, 2000), (4, 3, 7), (2, 2, 40)):
        got = phrases.collocations(frame, longest, least, 50, top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert {tuple(r) for r in got.collect()} == by_hand(docs, longest, least, top)


def test_scores_are_exact_for_large_counts(spark):
    """Counts whose products pass 64 bits, given as they would come from a large corpus."""
    a, left, right = 3_000_000_019, 3_000_000_977, 40_000_000_003
    counts = spark.createDataFrame([(["x", "y"], a), (["x"], left), (["y"], right), ([], 10**12)], "words array<string>, f long")
    original = phrases.phrase_counts
    try:
        phrases.phrase_counts = lambda *_: counts.withColumn("lang", F.lit("en"))
        row, = phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect()
    finally:
        phrases.phrase_counts = original
    assert row["score"] == 1_000_000 * a * a // (left * right)


def test_blocks_add_up(monkeypatch):
    """Windows counted in many blocks are those counted at once."""
    langs, found = zip(*texts(6, 400))
    batch = pa.RecordBatch.from_arrays([pa.array(langs), pa.array([None, *found[1:]])], ["lang", "text"])
    totals = []
    for size in (1 << 22, 900, 1):
        monkeypatch.setattr(phrases, "BLOCK", size)
        counts = Counter()
        for block in phrases._blocks(batch):
            for row in phrases._windows(*block, 3).to_pylist():
                counts[row["lang"], row["phrase"]] += row["f"]
        totals.append(counts)
    assert totals[0] == totals[1] == totals[2] and sum(totals[0].values()) > 1000


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_long_windows_of_many_words():
    """More possible windows than numbers of 64 bits."""
    words = [f"w{i % 3001}" for i in range(0, 60_000, 7)]
    found = phrases._windows(pa.array(["en", None]), pa.array([" ".join(words), " ".join(words[:50])]), 7).to_pylist()
    padded = lambda part: Counter(" ".join((part + ["."] * 7)[i:i + 7]) for i in range(len(part)))
    assert {(r["lang"], r["phrase"]): r["f"] for r in found} == {
        (lang, phrase): f for lang, part in (("en", words), ("und", words[:50])) for phrase, f in padded(part).items()}


def test_rare_windows_share_rows():
    """Many windows travel in one row, and their counts don't depend on which leads are spread."""
    rng = random.Random(5)
    text = " ".join(rng.choice(["of the", f"w{rng.randrange(3000)}"]) for _ in range(300_000))
    windows = phrases._windows(pa.array(["en"]), pa.array([text]), 3)
    want = Counter({(r["lang"], r["phrase"]): r["f"] for r in windows.to_pylist()})
    most = windows.group_by("lead").aggregate([("f", "sum")]).sort_by([("f_sum", "descending")])["lead"][0].as_py()
    for common in ([], [most]):
        shares = phrases._shared_out(windows, common)
        assert shares.num_rows < windows.num_rows / 5
        assert (max(shares["share"].to_pylist()) >= phrases.SHARES) == bool(common)
        got = Counter()
        shares = shares.cast(pa.schema([(n, pa.string() if n in ("lang", "phrases") else pa.int64()) for n in shares.column_names]))
        sorted_shares = shares.sort_by([("lang", "ascending"), ("share", "ascending")]).to_batches(max_chunksize=100)
        for part in phrases._totals(1)(iter(sorted_shares)):
            got.update({(r["lang"], f"{r['lead']} {r['last']}"): r["f"] for r in part.to_pylist() if r["last"]})
        assert got == want
