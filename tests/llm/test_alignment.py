"""Links between tokens against both tokenizers run over whole texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from emberflow.llm import alignment
from tests.llm.corpus import SCHEMA, corpus, table

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made-up texts with split characters, odd blanks, special tokens and long runs.
ODD = ["漢字 𝔘😀 ok", "  two  blanks ", "\n", " ", "a   b", "▁ x", "x ▁y", "tab\t here \n\nnew", "<|endoftext|> <s> </s> <0x41>",
       "=-" * 3000, "ab" * 2500, " " * 500, "é é", "a\x00b \x1c c", "don't we'll  ' s", "　wide　 blank", "﻿ mark", "हिन्दी में"]


def expected(texts):
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = alignment.byte_letters()
    linked, groups = [], []
    for text in texts:
        links, found = Counter(), []
        if text:
            ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
            spelt_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
            spelt_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
            if b"".join(spelt_a) == b"".join(spelt_b) == f" {text}".encode():
                ends = [[sum(map(len, spelt[:1]))] for spelt in (spelt_a, spelt_b)]
                for end, spelt in zip(ends, (spelt_a, spelt_b)):
                    for token in spelt[1:]:
                        end.append(end[-1] + len(token))
                i = j = 0
                for cut in sorted(set(ends[0]) & set(ends[1])):
                    k, m = ends[0].index(cut, i) + 1, ends[1].index(cut, j) + 1
                    found.append((ids_a[i:k], ids_b[j:m]))
                    for x, times in Counter(ids_a[i:k]).items():
                        for y, more in Counter(ids_b[j:m]).items():
                            links[x, y] += times * more
                    i, j = k, m
        linked.append(links)
        groups.append(found)
    held = Counter(pair for links in linked for pair in links)
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    for links, found in zip(linked, groups):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        yield (sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), sum(links.values()),
               sum(n for (x, y), n in links.items() if held[x, y] == most[x]), sum(n * held[pair] for pair, n in links.items()),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


def key(row):
    return tuple(map(str, row))


def test_links_equal_whole_texts(spark):
    rows = corpus() + [(1000 + i, t, None, None, None, None, None) for i, t in enumerate(ODD)]
    got = alignment.link_tokens(table(spark, rows), *FILES)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want = [(r[0], *found) for r, found in zip(rows, expected([r[1] for r in rows]))]
    assert sorted(map(key, got.collect())) == sorted(map(key, want))
    assert alignment.link_tokens(spark.createDataFrame([], SCHEMA), *FILES).count() == 0


def test_links_of_the_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    want = [(i, *found) for i, found in zip(texts, expected(texts.values()))]
    assert sorted(map(key, alignment.linked_documents(spark, sf0001).collect())) == sorted(map(key, want))


def test_groups_as_text(spark):
    rows = alignment.facing_tokens(spark.createDataFrame([("a <s>",), (None,)], "text string"), *FILES).collect()
    assert rows[0].groups.count("|") == rows[0].groups.count(";") + 1 and rows[1].groups == ""


def test_forgets_when_full(monkeypatch):
    monkeypatch.setattr(alignment, "MOST_KNOWN", 3)
    known = alignment.Segments(alignment.Tokenizers(*map(alignment.read, FILES)))
    first = alignment.texts_in_segments(known, ["one two", "three"])[1]
    assert alignment.texts_in_segments(known, ["four five"])[1] != first[:1] and len(known.number) == 2
    assert alignment.texts_in_segments(known, ["one two", "three"])[1] == first


def test_a_shard_is_read_in_blocks(spark):
    texts = [f"{i} " + "some words said again " * 12_000 for i in range(9)] + [None, ""]
    docs = pa.table({"doc_id": list(range(11)), "text": texts})
    blocks = alignment.in_blocks(docs)
    assert pa.concat_tables(blocks).equals(docs)
    assert max(sum(len(t or "") for t in block["text"].to_pylist()) for block in blocks) <= alignment.BLOCK_BYTES + len(texts[0])
    rows = alignment.link_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), *FILES).collect()
    assert sorted((tuple(r) for r in rows), key=key) == sorted(((i, *e) for i, e in enumerate(expected(texts))), key=key)


def test_segments_that_come_again_stay_known(monkeypatch):
    monkeypatch.setattr(alignment, "MOST_KNOWN", 4)
    tokenizers = alignment.Tokenizers(*map(alignment.read, FILES))
    known = alignment.Segments(tokenizers)
    for text in ("two one", "one three", "four five"):
        alignment.texts_in_segments(known, [text])
    assert known.number.keys() == {"one", "four", "five"}
    whole = alignment.Segments(tokenizers)
    assert alignment.texts_in_segments(known, ["five one"])[1] == alignment.texts_in_segments(whole, ["five one"])[1]
    for segment, n in known.number.items():
        alignment.texts_in_segments(whole, [segment])
        m = whole.number[segment]
        assert known.counts[n].tolist() == whole.counts[m].tolist()
        assert known.pairs[slice(*known.pair_ends[n:n + 2])].tolist() == whole.pairs[slice(*whole.pair_ends[m:m + 2])].tolist()
