from toxlake.llm.licenses import TEMPLATES, license_matches


def test_notices_texts_and_edits(spark, prose):
    body, mit = " ".join(prose(1, 300)), TEMPLATES["MIT"]
    edited = mit.replace("free of charge, ", "").replace("modify", "change").upper()
    rows = [(1, f"{body}\nReleased under the MIT license.\n{body}"), (2, f"{body} {mit} {body} {mit}"), (3, f"{body} {edited}"), (4, body), (5, None), (6, ""),
            (7, "Released under the"), (8, "MIT License."), (1, f"{body}\nReleased under the MIT license.\n{body}"),
            (9, "licensed under the apache-license version 2.0")]
    found = sorted(map(tuple, license_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    n = len(mit.replace('"', "").replace("/", " ").split())
    assert [(r[0], r[1]) for r in found] == [(1, "MIT notice")] * 2 + [(2, "MIT")] * 2 + [(3, "MIT"), (9, "Apache-2.0 notice")]
    assert found[0][2:] == (1.0, 300, 305)
    assert found[2][2:] == (1.0, 300, 300 + n) and found[3][2:] == (1.0, 600 + n, 600 + 2 * n)
    assert 0.85 < found[4][2] < 1 and found[4][3] == 300


def test_no_templates_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id long, text string")
    assert license_matches(docs, {}).count() == 0
    assert license_matches(docs.where("false")).count() == 0


def found_in(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted(map(tuple, license_matches(docs).collect()), key=lambda row: (row[0], row[3]))


def test_look_alikes_are_told_apart(spark):
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0 header", "LGPL-3.0 header", "AGPL-3.0 header", "GPL-3.0", "AGPL-3.0",
             "MPL-2.0", "CC-BY-4.0", "CC-BY-NC-4.0 notice"]
    found = found_in(spark, *[TEMPLATES[name] for name in names])
    assert [(row[1], row[2]) for row in found] == [(name, 1.0) for name in names]


def test_short_notices_with_a_changed_word(spark):
    found = found_in(spark, "Distributed under the MIT License", "Released under the MIT Licence", "Released under the Sample License")
    assert [row[:3] for row in found] == [(0, "MIT notice", 0.8), (1, "MIT notice", 0.8)]


def test_notices_on_consecutive_lines(spark):
    found = found_in(spark, "Released under the MIT License.\n" * 3)
    assert [row[1:] for row in found] == [("MIT notice", 1.0, at, at + 5) for at in (0, 5, 10)]
