"""Phrases whose words stand together more often than their parts suggest.

Only the longest windows are counted: every word together with the words that
follow it, padded at the end of a piece of text.  A shorter phrase occurs as often
as the windows that start with it, so ROLLUP over the leading columns counts all
shorter phrases, and the text is cut into n-grams once.  Most windows are rare, so
they travel by the share, many to a row, and not as rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from toxlake.llm.words import hashed_words, mix
from toxlake.session import discard, freeze

#: What ends a piece of text; no phrase goes beyond it.
_STOPS = r"[.,;:!?\n\x0b\x0c\r]+"
#: Stands for a stop and pads windows; no word contains it.
_STOP = "."
#: Bytes of text cut into windows at a time; a longer text is a block of its own.
BLOCK = 1 << 22
#: Shares into which the windows of a language are dealt by their leads (windows without their last word).
SHARES = 2048
#: Leads whose windows are spread over several shares.
COMMON_LEADS = 256
#: Further shares for such leads, and parts into which the candidates of a language are dealt before its best are chosen.
_DEALS = 256

_EXACT = "decimal(38,0)"


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """``lang`` and ``text`` of consecutive rows with at most BLOCK bytes of text, or of one row."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        end = max(int(np.searchsorted(upto, (upto[at - 1] if at else 0) + BLOCK, "right")), at + 1)
        yield batch["lang"][at:end], batch["text"][at:end]
        at = end


def _windows(langs: pa.Array, texts: pa.Array, longest: int) -> pa.Table:
    """``lang, phrase, f``: how often each word stands before the next ones of its piece, padded to ``longest`` words.

    ``lead`` and ``whole`` are hashes of the phrase without its last word and with it.
    """
    # Lower-cased before the cast: the other way round, Arrow mixes up the texts of a slice.
    lowered = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    marked = pc.replace_substring_regex(lowered, _STOPS, f" {_STOP} ")
    # Every text ends with a stop, so that no window reaches into the next one.
    stop, gap = (pa.scalar(x, pa.large_string()) for x in (_STOP, " "))
    tokens = pc.split_pattern(pc.binary_join_element_wise(pc.replace_substring(marked, "\t", " "), stop, gap), " ")
    words, rows = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    filled = pc.not_equal(words, "")
    words, rows = words.filter(filled), rows.filter(filled)
    # Words become numbers in their own order, so that windows are counted and sorted as numbers.
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    known = coded.dictionary.take(order)
    codes = np.argsort(order.to_numpy())[coded.indices.to_numpy()]
    end = pc.index(known, stop).as_py()
    inside = codes != end
    starts, open_, leads = np.flatnonzero(inside), True, []
    langs = pc.fill_null(langs, "und").dictionary_encode()
    key, most = langs.indices.to_numpy()[rows.to_numpy()[starts]].astype(np.int64), len(langs.dictionary)
    for k in range(longest):
        # The last token is a stop, so what lies beyond the end is never open.
        ahead = np.minimum(starts + k, len(codes) - 1)
        open_ = open_ & inside[ahead]
        leads.append(np.where(open_, codes[ahead], end))
        if most * len(known) >= 1 << 63:
            key, most = np.unique(key, return_inverse=True)[1], len(key)
        key, most = key * len(known) + leads[-1], most * len(known)
    _, first, f = np.unique(key, return_index=True, return_counts=True)  # neighbours with equal starts shuffle in less space
    phrase = pc.binary_join_element_wise(*[known.take(pa.array(lead[first])) for lead in leads], gap)
    hashes = np.concatenate([np.zeros(0, np.uint64), *[found for *_, found in hashed_words(known)]])
    whole = np.zeros(len(first), np.uint64)
    for codes_ahead in leads:
        lead, whole = whole, mix(whole + hashes[codes_ahead[first]])
    return pa.table({"lang": langs.dictionary.take(langs.indices.take(rows.take(pa.array(starts[first])))), "phrase": phrase, "f": f,
                     "lead": lead.view(np.int64), "whole": whole.view(np.int64)})


def _shared_out(windows: pa.Table, common: list[int]) -> pa.Table:
    """``lang, share, f, phrases``: the windows of a share that occur equally often, one per line."""
    lead, f = windows["lead"].to_numpy(), windows["f"].to_numpy()
    share = np.where(np.isin(lead, common), SHARES + windows["whole"].to_numpy() % _DEALS, lead % SHARES)
    langs = windows["lang"].combine_chunks().dictionary_encode()
    place = langs.indices.to_numpy().astype(np.int64) * (SHARES + _DEALS) + share
    order = np.lexsort((f, place))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(place[order]) != 0) | (np.diff(f[order]) != 0)
    starts = np.flatnonzero(new)
    phrases = pa.ListArray.from_arrays(np.append(starts, len(order)).astype(np.int32), windows["phrase"].combine_chunks().take(pa.array(order)))
    first = order[starts]
    return pa.table({"lang": langs.dictionary.take(langs.indices.take(pa.array(first))), "share": share[first], "f": f[first],
                     "phrases": pc.binary_join(phrases, pa.scalar("\n", pa.large_string()))})


def _shares_of(docs: DataFrame, longest: int, common: list[int]) -> DataFrame:
    """``lang, share, f, phrases``: windows counted per block of text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                for part in _shared_out(_windows(*block, longest), common).to_batches(max_chunksize=1000):
                    yield pa.RecordBatch.from_arrays([part["lang"].cast(pa.string()), part["share"], part["f"], part["phrases"].cast(pa.string())],
                                                     ["lang", "share", "f", "phrases"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, share long, f long, phrases string")


def _common_leads(docs: DataFrame, longest: int) -> list[int]:
    """Hashes of the most common leads in about a hundredth of the texts; they only decide how windows are dealt to tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                found = _windows(*block, longest).group_by("lead").aggregate([("f", "sum")])
                yield from found.select(["lead", "f_sum"]).rename_columns(["lead", "f"]).to_batches()

    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(100)) == 0).select("lang", "text")
    counted = some.mapInArrow(count, "lead long, f long").groupBy("lead").agg(F.sum("f").alias("f"))
    return [r["lead"] for r in counted.orderBy(F.desc("f"), "lead").limit(COMMON_LEADS).collect()]


def _single(shares: pa.RecordBatch) -> pa.Table:
    """``lang, common, phrase, f``: a row for each window of the shares."""
    lines = pc.split_pattern(shares["phrases"], "\n")
    rows = pc.list_parent_indices(lines)
    return pa.table({"lang": shares["lang"].take(rows), "common": pc.greater_equal(shares["share"], SHARES).take(rows),
                     "phrase": pc.list_flatten(lines), "f": shares["f"].take(rows)})


def _totals(least: int):
    """Add up sorted shares: ``lang, lead, last, f`` of frequent windows, and of every lead with a null ``last``.

    The last word of a rare lead is replaced by a stop, as only the words before it still count.
    """
    def settled(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.concat_tables([_single(part) for part in parts]).group_by(["lang", "common", "phrase"]).aggregate([("f", "sum")])
        words = pc.split_pattern(whole["phrase"], " ", max_splits=1, reverse=True)
        whole = whole.append_column("lead", pc.list_element(words, 0)).append_column("last", pc.list_element(words, 1))
        leads = whole.group_by(["lang", "common", "lead"]).aggregate([("f_sum", "sum")])
        # A common lead has windows in other shares as well.
        rare = pc.and_(pc.less(leads["f_sum_sum"], least), pc.invert(leads["common"]))
        names = pc.if_else(rare, pc.replace_substring_regex(leads["lead"], "[^ ]+$", _STOP), leads["lead"])
        leads = pa.table({"lang": leads["lang"], "lead": names, "f": leads["f_sum_sum"]}).group_by(["lang", "lead"]).aggregate([("f", "sum")])
        leads = leads.append_column("last", pa.nulls(len(leads), pa.string()))
        whole = whole.filter(pc.greater_equal(whole["f_sum"], least))
        for found in (whole, leads):
            yield from found.select(["lang", "lead", "last", "f_sum"]).rename_columns(["lang", "lead", "last", "f"]).to_batches()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last share of a batch may go on in the next one.
            other = reduce(pc.or_, [pc.not_equal(batch[name], batch[name][-1]) for name in ("lang", "share")]).to_numpy(zero_copy_only=False)
            cut = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
            if cut and size > BLOCK:
                yield from settled([*held, batch[:cut]])
                held, size, batch = [], 0, batch[cut:]
            held.append(batch)
            size += batch.nbytes
        if held:
            yield from settled(held)

    return add_up


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, words, f`` of all phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    The empty phrase stands for the language and counts all its words.  Windows
    with one lead meet in one share, which then has the lead's count as well; the
    most common leads are spread over many shares by their last word.
    """
    dealt = _shares_of(docs, longest, _common_leads(docs, longest)).repartition("lang", "share").sortWithinPartitions("lang", "share")
    counted = freeze(dealt.mapInArrow(_totals(least), "lang string, lead string, last string, f long"))
    whole = counted.where("last IS NOT NULL").select("lang", F.split(F.concat_ws(" ", "lead", "last"), " ").alias("words"), "f")
    columns = [f"w{k}" for k in range(longest - 1)]
    shorter = (counted.where("last IS NULL").select("lang", "f", *[F.get(F.split("lead", " "), k).alias(c) for k, c in enumerate(columns)])
               .rollup("lang", *columns).agg(F.sum("f").alias("f")).where("lang IS NOT NULL")
               .select("lang", F.array_compact(F.array(*columns)).alias("words"), "f"))
    # A padded window is no phrase of its own: its words are counted with a shorter one.
    return whole.unionByName(shorter.where((F.col("f") >= least) | (F.size("words") == 0))).where(~F.array_contains("words", _STOP))


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _covered(candidates: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: the greatest count of a longer candidate that holds the phrase."""
    size = F.size("words")
    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: _part(F.col("words"), start, length))))
    return (candidates.where(size > 2).select("lang", F.explode(inside).alias("phrase"), "f")
            .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, held_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends.  A phrase
    of 2 to ``longest`` words is a candidate if it occurs ``least`` times or more
    (``a``).  Of its cuts into two parts with counts ``l`` and ``r``, the one with
    the lowest ``score = 1,000,000·a²/(l·r)``, rounded down, counts; the first of
    equal ones.  A candidate is left out where a longer one holds it and occurs at
    least ``held_percent`` % as often.  ``n`` counts the words of the language; null is
    the language ``und``.  Null and empty texts have no words, and repeated rows count each time.
    """
    counts = freeze(phrase_counts(docs.select("lang", "text"), longest, least))
    known = counts.where(F.size("words") > 0).select("lang", F.array_join("words", " ").alias("part"), "f")
    candidates = counts.where(F.size("words") > 1).withColumn("phrase", F.array_join("words", " "))
    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("first"),
                       _part(F.col("words"), F.col("k") + 1, F.size("words")).alias("rest"))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("part").alias(side), F.col("f").alias(count)), ["lang", side])
    exact = lambda *factors: reduce(lambda x, y: f"({x} * CAST({y} AS {_EXACT}))", factors[1:], f"CAST({factors[0]} AS {_EXACT})")
    score = F.expr(f"{exact('1000000', 'a', 'a')} DIV {exact('l', 'r')}")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    kept = (scored.join(_covered(candidates), ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < held_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # The best of each deal first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    deal = F.pmod(F.xxhash64("phrase"), F.lit(_DEALS))
    for group in ([F.col("lang"), deal], [F.col("lang")]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    sizes = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    result = freeze(kept.join(F.broadcast(sizes), "lang").select(  # one row per language
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
    discard(counts)
    return result
