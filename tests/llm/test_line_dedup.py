"""Line removal against a comparison of all lines in plain Python."""

import random

import pyarrow as pa
import pytest

from daybook.llm import line_dedup
from daybook.llm.line_dedup import BANDS, SHINGLE, drop_repeated_lines, jaccard, line_bands
from tests.llm.test_components import union_find


def shingles(line):
    raw = line.encode()
    return {raw[i : i + SHINGLE] for i in range(max(1, len(raw) - SHINGLE + 1))}


def expected(rows):
    places = [
        ((key is None, key, at), line.strip(" "))
        for key, text in rows
        if text is not None
        for at, line in enumerate(text.split("\n"))
    ]
    sets = {line: shingles(line) for _, line in places if line}
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = union_find(links)
    first = {}
    for place, line in sorted(places, key=lambda found: (found[0][0], found[0][1] or 0, found[0][2])):
        if line:
            first.setdefault(root.get(line, line), place)
    kept = set(first.values())
    blank = {place for place, line in places if not line}
    texts = {}
    for key, text in rows:
        lines = text.split("\n") if text is not None else []
        left = [line for at, line in enumerate(lines) if (key is None, key, at) in kept | blank]
        texts[key] = (None if text is None else "\n".join(left), len(lines), len(lines) - len(left))
    return texts


def test_matches_comparison_of_all_lines(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(500)]
    base = [" ".join(rng.choices(words, k=40)) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "\n\n  \n"), (3, "x"), (4, "x \ny\nx"), (5, "雨の日は家で本を読むのが好きです。静かな音を聞きながら過ごします。" * 3)]
    rows.append((6, rows[-1][1] + "雪"))
    rows.append((7, "long " * 20_000))
    for key in range(10, 60):
        lines = []
        for _ in range(rng.randint(1, 5)):
            line = rng.choice(base).split()
            if rng.random() < 0.6:
                line[rng.randrange(40)] = rng.choice(words)
            lines.append(rng.choice(["", "  "]) + " ".join(line))
            lines.append(" ".join(rng.choices(words, k=rng.randint(1, 30))))
        rows.append((key, "\n".join(lines)))
    rows.append((None, base[0] + "\nonly under a null key"))
    table = spark.createDataFrame([(k, t, "z") for k, t in rows], "doc_id long, text string, n_lines string").repartition(4)
    found = {row.doc_id: (row.text, row.n_lines, row.n_removed) for row in drop_repeated_lines(table).collect()}
    assert found == expected(rows)


@pytest.mark.parametrize("side_bytes", [1 << 18, 10_000])
def test_near_copies_among_many_lines_of_one_template(spark, monkeypatch, side_bytes):
    monkeypatch.setattr(line_dedup, "SIDE_BYTES", side_bytes)
    rng = random.Random(8)

    def word():
        return "".join(rng.choices("abcdefghijklmnop", k=6))

    template = [word() for _ in range(60)]
    # Any two lines have a similarity of about 0.76, just too little to be linked.
    lines = [" ".join([*template[:30], *(word() for _ in range(8)), *template[30:]]) for _ in range(200)]
    copies = [f"{line}{rng.choice('xyz')}" for line in lines]
    rows = list(enumerate(lines + copies))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {row.doc_id: (row.text, row.n_lines, row.n_removed) for row in drop_repeated_lines(table).collect()}
    assert found == expected(rows)
    assert sum(removed for _, _, removed in found.values()) == len(copies)


def test_repeated_rows_come_out_alike_and_empty_table(spark):
    table = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, " a b c\nd")], "id long, body string")
    found = sorted(tuple(row) for row in drop_repeated_lines(table, "id", "body").collect())
    assert found == [(1, "a b c", 1, 0), (1, "a b c", 1, 0), (2, "d", 2, 1)]
    assert drop_repeated_lines(table.limit(0), "id", "body").count() == 0


def test_long_lines_and_sliced_batches_get_the_same_buckets():
    rng = random.Random(5)
    lines = ["".join(rng.choices("abcdefgh ", k=size)).encode() for size in (3, 8, 300_000, 9, 7, 40, 131_080, 8)]
    whole = line_bands(pa.array(lines)).to_pylist()
    assert [len(found) for found in whole] == [BANDS if len(line) >= SHINGLE else 0 for line in lines]
    assert whole == [line_bands(pa.array([line])).to_pylist()[0] for line in lines]
    assert line_bands(pa.array(lines)[2:5]).to_pylist() == whole[2:5]


def test_most_similar_lines_share_a_bucket():
    rng = random.Random(6)
    met = 0
    for _ in range(300):
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(40)]
        other = [*words[:35], *("".join(rng.choices("abcdefghij", k=6)) for _ in range(3)), *words[38:]]
        left, right = (pa.array([" ".join(line).encode()]) for line in (words, other))
        assert jaccard(left, right)[0].as_py() >= 0.8
        met += bool(set(line_bands(left)[0].as_py()) & set(line_bands(right)[0].as_py()))
    assert met >= 290
