"""Periodic word runs against a search that tries every period at every place."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from aisle.llm import queries, word_runs


def plain_runs(words, min_words=24, min_repeats=3):
    """Start, length and smallest period of each run, by start, then period."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(min_words, min_repeats * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _periodic(rng, phrases):
    """Made-up text of phrases repeated up to eight times, cut anywhere."""
    words = []
    for _ in range(phrases):
        phrase = [rng.choice(("a", "b", "A", "cé", "d")) for _ in range(rng.randrange(1, 30))]
        words += (phrase * rng.randrange(1, 9))[:rng.randrange(1, 150)]
    return words


def _check(spark, texts, **options):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    got = word_runs.word_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string"), **options)
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^ \t\n\v\f\r]+", texts[r.id] or "")
        runs = plain_runs(words, **options)
        assert [tuple(x) for x in r.runs] == runs
        assert (r.n_words, r.collapsed) == (len(words), plain_collapse(words, runs))


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(7)
    texts = [" ".join(_periodic(rng, k % 6)) for k in range(200)]
    long = "\n".join(f"w{i % 700}" for i in range(5000)) + " end"
    _check(spark, [None, "", " \t\n", "one", "a " * 24, "a " * 23, "Ab ab " * 20, long, texts[5], texts[5], *texts])
    _check(spark, texts, min_words=10, min_repeats=2)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=12), st.integers(1, 12)), max_size=5))
def test_grammar_finds_every_run(parts):
    import numpy as np

    words = [w for phrase, times in parts for w in phrase * times]
    hashes = (np.array(words, np.uint64) + np.uint64(1)) << np.uint64(40)
    found = word_runs.find_runs(hashes, np.array([0, len(words)]))
    assert [(s, e - s, p) for s, e, p in found.tolist()] == plain_runs(words)


def test_no_rows_and_report(spark):
    schema = "doc_id long, text string, start long"
    assert word_runs.word_runs(spark.createDataFrame([], schema)).count() == 0
    # Two runs: "a b" 13 times is repeated most; a null text has none.
    text = "x y z " * 9 + "q " + "a b " * 13
    rows = {r.doc_id: r for r in queries.periodic_runs(spark.createDataFrame([(1, text, 0), (None, None, 0)], schema)).collect()}
    assert tuple(rows[1])[1:6] == (2, 28, 26, 2, 13000) and tuple(rows[None])[1:6] == (0, None, None, None, None)
