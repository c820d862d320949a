"""Repeated stretches against every period tried at every place."""

import random

from hypothesis import given, settings, strategies as st

from emberflow.llm import periods
from tests.llm.corpus import corpus, table


def expected(words):
    """All runs: maximal stretches per period, kept where no smaller period fits them."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(rng):
    """Words of few kinds, with stretches that repeat and some that repeat repeats."""
    words = []
    for _ in range(rng.randint(1, 6)):
        part = [rng.choice("abcdef"[:rng.randint(1, 6)]) for _ in range(rng.randint(1, 25))]
        if rng.random() < 0.5:
            part = part * rng.randint(1, 9) + [rng.choice("xyz")]
        words += part * rng.randint(1, 7) + part[:rng.randint(0, len(part))]
    return [w.encode() for w in words]


def test_finds_every_run():
    rng = random.Random(5)
    for _ in range(30):
        texts = [made_up(rng) for _ in range(8)] + [[]]
        assert periods.find_runs(texts) == [expected(t) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=70), max_size=4))
def test_finds_every_run_of_any_words(texts):
    assert periods.find_runs(texts) == [expected(t) for t in texts]


def test_long_runs():
    rng = random.Random(6)
    part = [str(rng.randint(0, 50)).encode() for _ in range(5000)]
    texts = [part * 5, [b"a"] * 60_000, ([b"a"] * 999 + [b"b"]) * 40]
    assert periods.find_runs(texts)[0][-1] == (0, 25_000, 5000)
    assert periods.find_runs(texts)[1] == [(0, 60_000, 1)]
    assert periods.find_runs(texts)[2][:2] == [(0, 999, 1), (0, 40_000, 1000)]


def test_collapses_runs_of_a_table(spark):
    rows = corpus() + [(900, "x  y " * 9 + "z", None, None, None, None, None)]
    got = periods.repeated_stretches(table(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (r.row.text or "").encode().split()
        runs = expected(words) if len(words) < 1000 else []
        assert [tuple(run) for run in r.runs] == runs
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert r.collapsed.encode() == b" ".join(kept)
    assert periods.describe_runs(table(spark, rows).limit(0)).count() == 0
