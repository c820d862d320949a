"""Repeated words and bytes against a plain search through all windows."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from emberflow.llm.repeats import remove_repeats
from emberflow.llm.substrings import Texts, remove_substrings
from emberflow.llm.suffixes import SuffixOrder
from tests.llm.corpus import corpus, rank, table


def kept_items(rows, window, split):
    """(doc_id, items left, items removed) by comparing every window with every other."""
    items = [(row[0], split(row[1] or "")) for row in rows]
    first = {}
    for doc_id, found in items:
        for at in range(len(found) - window + 1):
            key = tuple(found[at:at + window])
            first[key] = min(first.get(key, rank(doc_id)), rank(doc_id))
    for doc_id, found in items:
        gone = set()
        for at in range(len(found) - window + 1):
            if first[tuple(found[at:at + window])] < rank(doc_id):
                gone.update(range(at, at + window))
        yield doc_id, [x for at, x in enumerate(found) if at not in gone], len(gone)


def ordered(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("window", [50, 7, 1])
def test_words_match_a_plain_search(spark, window):
    rows = corpus()
    got = [(r.doc_id, r.kept, r.n_removed) for r in remove_repeats(table(spark, rows), window).collect()]
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)
    assert ordered(got) == ordered((i, " ".join(left), gone) for i, left, gone in kept_items(rows, window, split))


@pytest.mark.parametrize("window", [50, 21])
def test_bytes_match_a_plain_search(spark, window):
    rows = corpus()
    got = [(r.doc_id, bytes(r.kept), r.n_removed) for r in remove_substrings(table(spark, rows), window).collect()]
    assert ordered(got) == ordered((i, bytes(left), gone) for i, left, gone in kept_items(rows, window, str.encode))


@pytest.mark.parametrize("crowd", [1, 5])
def test_crowded_samples_match_a_plain_search(spark, crowd):
    rows = corpus()
    got = [(r.doc_id, bytes(r.kept), r.n_removed) for r in remove_substrings(table(spark, rows), 50, crowd).collect()]
    assert ordered(got) == ordered((i, bytes(left), gone) for i, left, gone in kept_items(rows, 50, str.encode))


def test_a_common_phrase_does_not_meet_in_one_collection():
    texts = [f"{i * 7919:040d} a phrase that every document holds {i * 104729:040d}" for i in range(300)]
    shard = Texts(pa.table({"id": range(300), "text": texts}), 50, crowd=20)
    shard.find_pieces(shard.sample_question()[1])
    assert len(shard.pieces) > 300 and max(Counter(shard.sample_of.tolist()).values()) <= 20


@pytest.mark.parametrize("remove", [remove_repeats, remove_substrings])
def test_empty_table(spark, remove):
    assert remove(table(spark, [])).collect() == []


@pytest.mark.parametrize("texts", [[b"abab", b"bab", b"", b"abab"], [b"aaaa", b"aa"], [b"cab", b"abc"] * 3, [b""]])
def test_suffix_order(texts):
    suffixes = sorted((t[i:], n) for n, t in enumerate(texts) for i in range(len(t) + 1))
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    expected = [0] + [shared(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:])]
    assert SuffixOrder(texts).common.tolist() == expected
