"""Quality rules against a plain reading of them, and boilerplate lines of made-up documents."""

import random
from collections import Counter

from areastat.llm import line_rules

from .conftest import WORD


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(grams)
    repeated = {i + j for i, g in enumerate(grams) if count[g] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def as_rows(documents):
    return documents.selectExpr("monotonically_increasing_id() AS row", "source AS host", "text", "doc_id AS key")


def test_measures(documents):
    text = {r["doc_id"]: r["text"] for r in documents.collect()}
    got = line_rules.verdicts(as_rows(documents)).collect()
    assert len(got) == documents.count()
    for r in got:
        want = measures(text[r["key"]])
        assert tuple(r[m] for m in line_rules.MEASURES) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r["kept"] == (not r["base_failed"])      # no line is common here


def test_boilerplate_lines(spark):
    """Invented sites: a notice on 30 documents of one host goes, the same notice on few documents of another stays."""
    rng = random.Random(3)
    prose = lambda n: " ".join(str(rng.randint(0, 10 ** 9)) for _ in range(n))
    notice = "All rights reserved by the made-up publisher"
    article = "\n".join(prose(12) for _ in range(5))
    rows = [(i, f"{prose(30)}\n{notice}\n{prose(5)}", "a") for i in range(30)]
    rows += [(100 + i, f"{prose(30)}\n{notice}", "b") for i in range(5)]
    rows += [(200 + i, f"{notice}\n{prose(4)}", "a") for i in range(3)]           # little else
    rows += [(300 + i, article, "a") for i in range(40)]                          # copies of one article
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "length(text) AS n_chars")
    kept = {r["doc_id"]: r for r in line_rules.good_documents(documents).collect()}
    assert set(kept) == {r[0] for r in rows} - {200, 201, 202}
    for key, text, source in rows:
        if key in kept:
            want = text.replace(notice + "\n", "") if key < 100 else text
            assert (kept[key]["text"], kept[key]["n_chars"]) == (want, len(want))


def test_boilerplate_follows_the_host(spark):
    """Invented sites: pages that are little but a long notice go; on a large site, a line of few documents stays."""
    rng = random.Random(4)
    prose = lambda n: " ".join(str(rng.randint(0, 10 ** 9)) for _ in range(n))
    notice = prose(40)
    rows = [(i, "empty", f"{notice}\n{prose(4)}", i) for i in range(60)]
    rows += [(100 + i, "large", prose(12) + ("\nIn short" if i < 25 else ""), 100 + i) for i in range(3000)]
    got = line_rules.verdicts(spark.createDataFrame(rows, "row long, host string, text string, key long")).collect()
    assert {r["row"] for r in got if not r["kept"]} == set(range(60))
    assert {r["row"] for r in got if r["removed"]} == set(range(60))


def test_columns_and_empty_table(documents):
    kept = line_rules.good_documents(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} >= {5, 6, 7}
    assert line_rules.good_documents(documents.limit(0)).count() == 0
