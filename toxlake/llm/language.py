"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its typical four-byte n-grams.  The filters
are stored bit-sliced: row r holds bit r of every language's filter, so one
lookup per hash function returns the set of all languages that contain an
n-gram.  Per document and language the hits are counted, corrected for the false
positives that the filter's density predicts, and the largest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from toxlake.llm.grams import byte_grams, row_sums

UNKNOWN = "und"
GRAM = 4
#: An n-gram is typical of a language from this share of its n-grams on, so a filter holds 1 / share n-grams at most ...
LEAST_SHARE = 2e-5
#: ... unless it is this many times more common in another language.
MOST_RATIO = 5.0
HASHES = 3
#: Filter rows per n-gram of the largest language.
ROWS_PER_GRAM = 12


def _letters() -> np.ndarray:
    """Letters count as themselves, every other ASCII byte as a blank."""
    table = np.full(256, 32, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    table[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


def _rows(grams: np.ndarray, size: int) -> list[np.ndarray]:
    """The filter row of each n-gram for each hash function; ``size`` is a power of two."""
    h = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    bits = size.bit_length() - 1
    mask = np.uint64(size - 1)
    return [((h >> np.uint64(64 - bits - k * (64 - bits) // HASHES)) & mask).astype(np.int64) for k in range(HASHES)]


@dataclass
class LanguageFilters:
    languages: list[str]
    #: One row of words per 64 languages; bit l of word r: row r of the filter of language l.
    slices: np.ndarray
    false_positive: np.ndarray
    most_common: int

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram the set of languages whose filter has it, as bits."""
        rows = _rows(grams, self.slices.shape[1])
        found = self.slices[:, rows[0]]
        for row in rows[1:]:
            found &= self.slices[:, row]
        return found


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``(lang, gram, n)``: how often each n-gram occurs in the texts of each language."""
    def run(batches):
        table = _letters()
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            own = langs.indices.to_numpy(zero_copy_only=False)
            parts = []
            for first, starts, stops, grams in byte_grams(pc.utf8_lower(batch.column("text")), GRAM, table):
                rows = np.repeat(np.arange(len(starts)), stops - starts)
                at = np.arange(len(rows)) - np.repeat(np.cumsum(stops - starts) - (stops - starts), stops - starts)
                code = (own[first + rows].astype(np.uint64) << np.uint64(32)) | grams[np.repeat(starts, stops - starts) + at]
                parts.append(np.unique(code, return_counts=True))
            if not parts:
                continue
            codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            counts = np.bincount(where, weights=np.concatenate([n for _, n in parts]))
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array((codes >> np.uint64(32)).astype(np.int64))),
                pa.array((codes & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    return rows.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_filters(labelled: DataFrame) -> LanguageFilters:
    """Filters of all languages in ``labelled (lang, text)``, from all its texts."""
    counts = gram_counts(labelled).persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    typical = (counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
               .where(F.col("share") >= LEAST_SHARE).select("lang", "gram", "share").toArrow())
    sizes = {r["lang"]: r["total"] for r in totals.collect()}
    counts.unpersist()
    languages = sorted(sizes)
    grams = typical.column("gram").to_numpy().astype(np.uint32)
    share = typical.column("share").to_numpy()
    own = np.searchsorted(np.array(languages), np.array(typical.column("lang").to_pylist(), dtype=str)) if len(grams) else np.zeros(0, int)
    _, same = np.unique(grams, return_inverse=True)
    most = np.zeros(same.max() + 1 if len(same) else 0)
    np.maximum.at(most, same, share)
    keep = share * MOST_RATIO >= most[same]
    grams, own = grams[keep], own[keep]

    largest = int(np.bincount(own).max()) if len(own) else 1
    size = 1 << max(10, (ROWS_PER_GRAM * largest - 1).bit_length())
    slices = np.zeros((max(1, -(-len(languages) // 64)), size), np.uint64)
    density = []
    for k in range(len(languages)):
        member = np.zeros(size, bool)
        for row in _rows(grams[own == k], size):
            member[row] = True
        slices[k // 64] |= member.astype(np.uint64) << np.uint64(k % 64)
        density.append(member.mean())
    common = max(range(len(languages)), key=lambda k: sizes[languages[k]], default=0)
    return LanguageFilters(languages, slices, np.array(density) ** HASHES, common)


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document, from its whole text alone.

    ``score`` is the winner's share of the corrected hits of all languages.  A
    null text, or one without a letter, is ``und`` with score 0; a text none of
    whose n-grams is known gets the most common language with score 0; of equal
    counts the first language in alphabetical order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        model, table = shared.value, _letters()
        n_languages = len(model.languages)
        for batch in batches:
            texts = batch.column("text")
            hits = np.zeros((len(texts), max(n_languages, 1)))
            total = np.zeros(len(texts))
            for first, starts, stops, grams in byte_grams(pc.utf8_lower(texts), GRAM, table):
                rows = slice(first, first + len(starts))
                found = model.containing(grams)
                total[rows] += stops - starts
                for k in range(n_languages):
                    bit = (found[k // 64] >> np.uint64(k % 64)) & np.uint64(1)
                    hits[rows, k] += row_sums(bit, starts, stops)
            if n_languages:
                hits = np.maximum(hits - model.false_positive * total[:, None], 0) / (1 - model.false_positive)
            best, all_hits = hits.argmax(axis=1), hits.sum(axis=1)
            score = hits[np.arange(len(hits)), best] / np.maximum(all_hits, 1e-9)
            best = np.where(all_hits > 0, best, model.most_common)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (n_languages > 0)
            names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), lettered.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()),
                                              pa.array(np.where(lettered, np.clip(score, 0, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
