"""Contamination counts against a search through every window in plain Python."""

import random
import re

from daybook.llm.decontaminate import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window=13):
    words = words_of(text)
    hit, found = set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for start in range(len(words) - size + 1 if windows else 0):
            if tuple(words[start : start + size]) in windows:
                hit.update(range(start, start + size))
                found.add(str(item) if item is not None else "null")
    return len(words), len(hit), tuple(sorted(found))


def check(spark, documents, items):
    found = contamination(
        spark.createDataFrame([(*row, 0) for row in documents], "doc_id long, text string, n_hit int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    actual = sorted((str(row.doc_id), row.n_words, row.n_hit, tuple(row["items"])) for row in found)
    assert actual == sorted((str(key), *expected(text, items)) for key, text in documents)


def test_matches_full_search(spark):
    rng = random.Random(2)
    vocabulary = [*"abcdefghij", "été", "Éa", "x9", "Ünal"]

    def some(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [(i, " ".join(some(rng.randint(1, 40)))) for i in range(14)]
    items += [(20, None), (21, "..."), (22, "one"), (23, "a a a a a a a a a a a a a a"), (None, "null item text"), (3, "repeated key"), (24, items[0][1])]
    documents = [(0, None), (1, ""), (2, "--"), (3, "One"), (4, "a " * 60), (5, "ONE, null-ITEM text! repeated\x00key"), (6, "one " * 3000)]
    for i in range(40):
        passage = words_of(rng.choice(items)[1])
        start = rng.randint(0, max(0, len(passage) - 5))
        glue = rng.choice([" ", ", ", "\n", "_"])
        documents.append((10 + i, glue.join([*some(rng.randint(0, 30)), *passage[start:], *some(rng.randint(0, 30))]).title()))
    documents += [(10, "one"), (10, documents[12][1]), documents[12], (None, "one two"), (None, None)]
    check(spark, documents, items)


def test_empty_tables(spark):
    check(spark, [], [(1, "one two")])
    check(spark, [(1, "one two"), (2, None)], [])
