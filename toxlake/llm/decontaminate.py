"""Finding and removing passages of benchmark items in training documents.

Benchmark texts are small and fixed while the corpus grows, so their windows of
consecutive words are broadcast as a hash table and every document is scanned
once against it, without shuffling its text.  A benchmark beyond the size bound
is broadcast in blocks, one scan per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from toxlake.session import discard, freeze

#: Windows broadcast at once (about 200 bytes each).
BROADCAST_WINDOWS = 400_000

#: Words in which windows start that are looked up together.
STRETCH = 100

#: What separates words in lower-cased text, and words in original text; all characters beyond U+007F belong to words.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words of a text with ``A-Z`` lower-cased; null has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), _GAP), lambda w: w != "")


def _window_hashes(hashes: Column, length: Column) -> Column:
    """A hash for each run of ``length`` consecutive word hashes."""
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - length + 1, F.lit(0)))
    return F.transform(starts, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, length)))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``(item_id, length, hash, window)`` for the windows of every item; a shorter item is one window."""
    items = (benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
             .withColumn("length", F.least(F.size("words"), F.lit(size)))
             .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))
    return (items.select("item_id", "length", "words", F.posexplode(_window_hashes(F.col("hashes"), F.col("length"))).alias("at", "hash"))
            .select("item_id", "length", "hash", F.slice("words", F.col("at") + 1, F.col("length")).alias("window")).distinct())


def _merged(spans: Column) -> Column:
    """Sorted ``(start, end)`` spans with overlapping and touching ones joined."""
    kind = "array<struct<start:int,end:int>>"
    return F.aggregate(
        spans, F.array().cast(kind),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.get(done, F.size(done) - 1)["end"]),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
                F.get(done, F.size(done) - 1)["start"].alias("start"),
                F.greatest(F.get(done, F.size(done) - 1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))).cast(kind))


def passages(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """``(text_key, ranges, items)`` for each distinct text that holds a window of an item.

    ``ranges`` are the word ranges ``(start, end)`` inside occurrences, ``items``
    the ids of the items met.  ``text_key`` is the MD5 of the text, so copies are
    reported once.
    """
    windows = freeze(benchmark_windows(benchmark, size))
    shape = windows.groupBy("length").agg(F.count("*").alias("n")).collect()  # one row per length up to ``size``
    blocks = 1 + sum(r["n"] for r in shape) // BROADCAST_WINDOWS
    texts = docs.where("text IS NOT NULL").select(F.md5("text").alias("text_key"), _words(F.col("text")).alias("words"))
    # Every window is a row with the words around it, so long texts are cut first.
    # The outer forms, as the plain ones add a filter on the array that computes it anew for every position.
    cuts = F.transform(F.sequence(F.lit(0), F.size("words"), F.lit(STRETCH)), lambda first: F.struct(
        first.alias("first"), F.slice("words", first + 1, F.lit(STRETCH + size - 1)).alias("words")))
    texts = texts.select("text_key", F.explode_outer(cuts).alias("cut")).select("text_key", "cut.*")
    texts = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    found = None
    for length in sorted(r["length"] for r in shape):
        scan = texts.select("text_key", "first", "words", F.posexplode_outer(_window_hashes(F.col("hashes"), F.lit(length))).alias("at", "seen"))
        start = F.col("first") + F.col("at")
        for block in range(blocks):
            known = windows.where((F.col("length") == length) & (F.pmod("hash", F.lit(blocks)) == block))
            hits = (scan.join(F.broadcast(known), (F.col("seen") == F.col("hash"))
                              & (F.slice("words", F.col("at") + 1, F.lit(length)) == F.col("window")))
                    .select("text_key", "item_id", F.struct(start.alias("start"), (start + length).alias("end")).alias("span")))
            found = hits if found is None else found.unionByName(hits)
    if found is None:  # no item has a word
        found = texts.where("false").select("text_key", F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"),
                                            F.expr("struct(0 AS start, 0 AS end)").alias("span"))
    result = freeze(found.groupBy("text_key").agg(F.sort_array(F.collect_set("span")).alias("spans"),
                                                  F.collect_set("item_id").alias("items"))
                    .select("text_key", _merged(F.col("spans")).alias("ranges"), "items"))
    discard(windows)
    return result


def with_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items``, ``hit_ranges`` and ``contaminated`` to documents.

    ``n_hit`` counts the words inside any occurrence of ``size`` consecutive item
    words (or of a whole shorter item).  A document is contaminated when they are
    at least a twentieth of its words.  Null and empty texts have no words and
    are clean; items without words match nothing; repeated rows are judged alike.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    found = passages(docs, benchmark, size).withColumnRenamed("text_key", "_found_key")
    kept = docs.drop("n_words", "n_hit", "items", "hit_ranges", "contaminated", "ranges")
    joined = (kept.withColumns({"_text_key": F.md5("text"), "n_words": F.size(_words(F.col("text"))).cast("long")})
              .join(found, F.col("_text_key") == F.col("_found_key"), "left"))
    n_hit = F.aggregate("ranges", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    return (joined.withColumn("n_hit", F.coalesce(n_hit, F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce("items", F.array().cast(found.schema["items"].dataType)))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
            .withColumnRenamed("ranges", "hit_ranges").drop("_text_key", "_found_key"))


def without_passages(marked: DataFrame) -> DataFrame:
    """Cut the words in ``hit_ranges`` out of ``text``, with the gaps between them; other text stays as it is."""
    words = F.regexp_extract_all("text", F.lit(_WORD_ANY_CASE), F.lit(0))
    gaps = F.split("text", _WORD_ANY_CASE)
    inside = lambda i: F.exists("hit_ranges", lambda r: (i >= r["start"]) & (i < r["end"]))
    joined = F.array_join(F.transform(gaps, lambda gap, i: F.concat(
        F.when(inside(i) & inside(i - 1), F.lit("")).otherwise(gap),
        F.when(inside(i), F.lit("")).otherwise(F.coalesce(F.get(words, i), F.lit(""))))), "")
    return marked.withColumn("text", F.when(F.col("n_hit") > 0, joined).otherwise(F.col("text")))
