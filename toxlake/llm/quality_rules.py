"""Quality rules whose thresholds adapt to each language and source.

Shares such as symbols per word character differ between a forum and a manual,
or between languages, so no fixed cut-off suits all.  Here every (language,
source) group gets a quantile sketch per measure and rejects only what lies far
outside its own distribution.

The sketch is a histogram on a logarithmic scale with a fixed relative error.
Its rows ``(group, measure, bucket, count)`` merge by adding counts, so tasks
pre-aggregate, a hot source costs one row per task and bucket, and a lost task
gives the same sketch again.  The fewer documents a group has, the more the usual
spread of its language counts beside its own; its own quartiles are always accepted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from toxlake.session import freeze

#: Relative error of a quantile taken from a sketch.
RELATIVE_ERROR = 0.01
#: Documents with which a group's own spread counts as much as that of its language.
EVEN_DOCUMENTS = 50
#: A value is out of range beyond the quartiles by this many interquartile ranges ...
FENCE_RANGES = 3.0
#: ... and by at least this distance, so that groups of nearly equal values keep theirs.
LEAST_DISTANCE = {"symbol_share": 0.05, "duplicate_line_share": 0.4, "word_length": 1.5}

_GAPS = r"[\x20\x09-\x0D]+"
_GAMMA = math.log((1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR))


def with_text_measures(docs: DataFrame) -> DataFrame:
    """Add the measures of the whole ``text`` (null: no words) as one struct column ``measures``.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines`` with a word; ``n_dup_lines``, those equal to an earlier
    line; ``n_repeat_words``, words inside three-word windows found twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _GAPS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    cut = docs.withColumns({
        "_words": F.transform(words, lambda w: F.xxhash64(w)),
        "_lines": F.transform(lines, lambda line: F.xxhash64(line)),
    })
    window = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    cut = cut.withColumn("_windows", F.slice(window, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    # Equal windows stand side by side once sorted; their positions then give the words they cover.
    placed = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                    F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    cut = cut.withColumn("_placed", placed)
    twice = F.filter("_placed", lambda x, i: (x["h"] == F.get("_placed", i - 1)["h"])
                     | (x["h"] == F.get("_placed", i + 1)["h"]))
    cut = cut.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_starts", k + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    count = lambda c: c.cast("long")
    # A list of one, so that filters on the measures stay above the array steps and do not repeat them for every word.
    return cut.withColumn("measures", F.explode_outer(F.array(F.struct(
        count(F.size("_words")).alias("n_words"),
        count(F.length(F.regexp_replace(text, _GAPS, ""))).alias("word_chars"),
        count(F.regexp_count(text, F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        count(F.size("_lines")).alias("n_lines"),
        count(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        count(F.coalesce(covered, F.lit(0))).alias("n_repeat_words"),
    )))).drop("_words", "_lines", "_windows", "_placed", "_starts")


def base_failed() -> Column:
    """Too short (under 50 words) or more than half of it repeated."""
    return (F.col("measures.n_words") < 50) | (100 * F.col("measures.n_repeat_words") > 50 * F.col("measures.n_words"))


def _shares() -> dict[str, Column]:
    m = lambda name: F.col(f"measures.{name}")
    return {
        "symbol_share": m("n_symbols") / F.greatest(m("word_chars"), F.lit(1)),
        "duplicate_line_share": m("n_dup_lines") / F.greatest(m("n_lines"), F.lit(1)),
        "word_length": m("word_chars") / F.greatest(m("n_words"), F.lit(1)),
    }


def quantile_sketches(measured: DataFrame) -> DataFrame:
    """``(lang, source, measure, bucket, n)`` over the documents that pass the base rules; zero has a null bucket."""
    values = F.explode(F.create_map(*[x for name, share in _shares().items() for x in (F.lit(name), share)]))
    return (measured.where(~base_failed()).select("lang", "source", values.alias("measure", "value"))
            .withColumn("bucket", F.when(F.col("value") > 0, F.ceil(F.log("value") / F.lit(_GAMMA)).cast("int")))
            .groupBy("lang", "source", "measure", "bucket").agg(F.count("*").alias("n")))


def quartiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """``q1``, ``q3`` and the ``total`` of documents per group of ``keys`` and measure, from merged sketches."""
    merged = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "measure")
    below = F.sum("n").over(group.orderBy(F.col("bucket").asc_nulls_first()))
    ranked = merged.withColumns({"upto": below, "total": F.sum("n").over(group)})
    value = F.coalesce(F.exp((F.col("bucket") - 0.5) * _GAMMA), F.lit(0.0))
    quartile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), value))
    return ranked.groupBy(*keys, "measure").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"), F.max("total").alias("total"))


def fences(sketches: DataFrame) -> DataFrame:
    """``lang, source, fence``: a map from measure to its lowest and highest accepted value, for each group."""
    wider = quartiles(sketches, ["lang"]).select(F.col("lang").alias("wider_lang"), F.col("measure").alias("wider_measure"), (F.col("q3") - F.col("q1")).alias("wider"))
    own = quartiles(sketches, ["lang", "source"])
    joined = own.join(wider, own["lang"].eqNullSafe(F.col("wider_lang")) & (own["measure"] == F.col("wider_measure")))
    weight = F.col("total") / (F.col("total") + EVEN_DOCUMENTS)
    spread = F.greatest(FENCE_RANGES * (weight * (F.col("q3") - F.col("q1")) + (1 - weight) * F.col("wider")),
                        F.create_map(*[F.lit(x) for kv in LEAST_DISTANCE.items() for x in kv])[F.col("measure")])
    return joined.groupBy("lang", "source").agg(F.map_from_entries(F.collect_list(F.struct(
        "measure", F.struct((F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))))).alias("fence"))


def judged(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` and ``kept`` to documents with measures.

    ``measured`` needs ``lang`` and ``source`` (null is a group like any other)
    and is read twice: store it first where that costs less than measuring again.
    A group without documents that pass the base rules has no thresholds.  Columns
    of ``measured`` with the names of the new ones are replaced.
    """
    measured = measured.drop("base_failed", "broken_rules", "kept")
    limits = freeze(fences(freeze(quantile_sketches(measured))).select(F.struct("lang", "source", "fence").alias("_limits")))
    joined = measured.join(limits, measured["lang"].eqNullSafe(F.col("_limits.lang")) & measured["source"].eqNullSafe(F.col("_limits.source")), "left")
    limit = F.col("_limits.fence")
    broken = F.array_compact(F.array(*[F.when((share < limit[name]["low"]) | (share > limit[name]["high"]), F.lit(name))
                                       for name, share in _shares().items()]))
    return (joined.withColumn("base_failed", base_failed()).withColumn("broken_rules", broken)
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)).drop("_limits"))
