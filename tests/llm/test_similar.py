import itertools
import random
import re

from toxlake.llm.similar import near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    first = {}
    for g, (doc, _) in zip(group, rows):
        first[g] = min(first.get(g, doc), doc)
    return sorted((doc, len(s), first[g]) for (doc, _), s, g in zip(rows, sets, group))


def test_groups_match_brute_force(spark, prose):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "One", "one two three", "one two three four five", "a b c d", "a b c d e"]
    passage = prose("shared", 40)
    for k in range(12):
        base = prose(k, rng.choice([5, 8, 30, 120, 300]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(copy))
        texts.append(" ".join(passage + base[:8]))  # mostly the passage that all of these share
    texts += [texts[12]] * 15
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_chain_of_copies_is_one_group(spark, prose):
    base, rows = prose("chain", 200), []
    for k in range(30):  # neighbours are alike, the ends are not
        rows.append((100 - k, " ".join(base[4 * k:] + [f"t{j}" for j in range(4 * k)])))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_empty_table_and_extra_columns(spark):
    schema = "doc_id long, text string, set_key string, component string, n int"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(3, "p q r s t u", "x", None, 1), (None, "p q r s t u", "y", "z", 2), (3, "p q r s t u", "x", None, 1)]
    found = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert [r["component_id"] for r in found] == [3, 3, 3]


def test_text_longer_than_one_piece(spark):
    long = "word " * 3 + "y" * 3_000_000 + " tail of the text " * 90_000
    rows = [(1, long), (2, long.upper()), (3, long[:-30_000])]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)
