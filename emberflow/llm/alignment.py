"""Which tokens of two tokenizers cover the same text.

One tokenizer is a byte-level BPE (A), the other a sentencepiece model with byte fallback
(B). Both get the text with a blank before it. Where a token of each ends at the same byte, the
text is cut, so that groups of tokens face each other. The tokenizers' own spans say where
tokens end; where a character of several bytes is split among tokens, their bytes do.

No token of either has a blank after another character. So a text falls apart into segments,
mostly words, that are encoded alike wherever they stand, and each worker encodes them once.

The documents lie in shards. Each shard names its linked pairs of tokens once and gets back how
many documents of the whole corpus link them, so neither texts nor tokens are shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from emberflow.llm.exchange import shard
from emberflow.llm.rows import written
from emberflow.session import work_path
from emberflow.sources.tables import load

BLANK = "▁"  # how sentencepiece writes a blank
CUT = re.compile(r" (?<=\S )(?=\S)")
AT_ONCE = 500  # segments encoded in one call
MOST_KNOWN, MOST_LETTERS = 500_000, 1 << 24  # segments a worker remembers, and their length
BLOCK_BYTES = 1 << 20  # text cut into segments at a time, as these take many times its memory
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
COUNTED = "doc_id bigint, " + "".join(f"{name} bigint, " for name in COUNTS)
LINKED = f"shard bigint, {COUNTED} groups_sha256 string, pairs array<bigint>, times array<bigint>"
RESULT = f"{COUNTED} n_best bigint, count_sum bigint, groups_sha256 string"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones stand for
    themselves, and the others follow from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    """Where tokens begin, and where they end."""
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2).T


class Tokenizers:
    """Both tokenizers, from the contents of their files."""

    def __init__(self, byte_bpe: bytes, piece_bpe: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a = Tokenizer.from_str(byte_bpe.decode())
        self.a.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = sorted((i, t) for t, i in self.a.get_vocab().items())
        self.a_bytes = [bytes(letters[c] for c in t) if letters.keys() >= set(t) else t.encode() for _, t in vocabulary]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in v]) for v in (self.a_bytes, self.b_bytes))
        if any(re.search(r"\S ", t.decode(errors="replace")) for t in self.a_bytes + self.b_bytes):
            raise ValueError("a token has a blank after another character, so texts can't be encoded in segments")

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """A's tokens of a blank and ``text`` and the byte at which each ends, then B's. None if
        the tokens don't spell the text."""
        spelt = f" {text}".encode()
        found = self.a.encode(f" {text}", add_special_tokens=False)
        pieces = self.b.encode(spelt[1:], return_type="offset_mapping")
        ids = found.ids, pieces["ids"]
        if any(b"".join(map(known.__getitem__, of)) != spelt for known, of in zip((self.a_bytes, self.b_bytes), ids)):
            return None
        a, b = (np.array(of, np.int64) for of in ids)
        # A's spans count characters. Tokens that share a character all span it whole.
        letters = np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32)
        byte = np.concatenate([[0], np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))])
        begin, end = spans(found.offsets)
        a_ends = np.where(np.append(begin[1:] < end[:-1], False), np.cumsum(self.a_sizes[a]), byte[end])
        # B's count bytes, without the first blank. Of tokens that share a character, only the last has a span.
        begin, end = spans(pieces["offsets"])
        return a, a_ends, b, np.where(begin == end, np.cumsum(self.b_sizes[b]), end + 1)


class Segments:
    """What a worker knows about segments: their tokens' groups as text, how many tokens,
    groups and links they have, and each linked pair with its number of links."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.letters = 0
        self.groups: list[str | None] = []  # None for a segment that the tokens don't spell
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.pairs = self.times = np.zeros(0, np.int64)
        self.pair_ends = np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)  # whether a segment came again since it was learned or last kept

    def forget_rare(self) -> None:
        """Keep only the segments that came again. Most of a corpus' segments are rare, but most of its
        text is made of few."""
        kept = np.flatnonzero(self.again)
        names = list(self.number)  # in the order of their numbers
        names = [names[n] for n in kept.tolist()]
        self.number = dict(zip(names, range(len(names))))
        self.letters = sum(map(len, names))
        self.groups = [self.groups[n] for n in kept.tolist()]
        self.counts = self.counts[kept]
        lengths = np.diff(self.pair_ends)[kept]
        place = stretches(self.pair_ends[kept], lengths)
        self.pairs, self.times = self.pairs[place], self.times[place]
        self.pair_ends = np.append(0, np.cumsum(lengths))
        self.again = np.zeros(len(kept), bool)

    def too_many(self, new: set[str]) -> bool:
        return len(self.number) + len(new) > MOST_KNOWN or self.letters > MOST_LETTERS

    def learn(self, segments: set[str]) -> None:
        new = {s for s in segments if s not in self.number}
        self.again[[self.number[s] for s in segments - new]] = True
        if self.too_many(new):
            self.forget_rare()
        if self.too_many(new):
            self.forget()
            new = segments
        # Segments with white space at an end are only encoded alike at an end of a text.
        inner = [s for s in new if s.strip() == s != ""]
        edge = [[s] for s in new if s.strip() != s or s == ""]
        parts = []
        for chunk in chain((inner[i:i + AT_ONCE] for i in range(0, len(inner), AT_ONCE)), edge):
            tokens = self.tokenizers.encode(" ".join(chunk))
            if tokens or len(chunk) == 1:
                parts.append((chunk, tokens))
            else:
                parts += [([s], self.tokenizers.encode(s)) for s in chunk]
        self._add([s for chunk, tokens in parts if tokens is None for s in chunk], None)
        parts = [p for p in parts if p[1]]
        if parts:
            starts = np.cumsum([0] + [tokens[1][-1] for _, tokens in parts])
            a, a_ends, b, b_ends = (np.concatenate([t[i] + (start if i % 2 else 0) for (_, t), start in zip(parts, starts)]) for i in range(4))
            self._add([s for chunk, _ in parts for s in chunk], (a, a_ends, b, b_ends))

    def _add(self, segments: list[str], tokens: tuple | None) -> None:
        self.number.update(zip(segments, range(len(self.groups), len(self.groups) + len(segments))))
        self.letters += sum(map(len, segments))
        self.again = np.append(self.again, np.zeros(len(segments), bool))
        if tokens is None:
            self.groups += [None] * len(segments)
            self.counts = np.concatenate([self.counts, np.zeros((len(segments), len(COUNTS)), np.int64)])
            self.pair_ends = np.append(self.pair_ends, np.repeat(self.pair_ends[-1], len(segments)))
            return
        a, a_ends, b, b_ends = tokens
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        segment = np.searchsorted(np.cumsum([len(s.encode()) + 1 for s in segments]), cuts)
        self.groups += written_out(a, group_a, b, group_b, segment)

        # Equal tokens of a group are put together first, as a long group may hold few different ones.
        (key_a, times_a), (key_b, times_b) = (np.unique(g << 32 | i, return_counts=True) for g, i in ((group_a, a), (group_b, b)))
        facing = np.bincount(key_b >> 32, minlength=len(cuts))
        many = facing[key_a >> 32]
        left = np.repeat(np.arange(len(key_a)), many)
        right = stretches((np.cumsum(facing) - facing)[key_a >> 32], many)
        times = times_a[left] * times_b[right]
        owner = segment[key_a[left] >> 32]
        size = len(segments)
        links = np.bincount(segment, np.bincount(group_a) * np.bincount(group_b), size)
        counts = [np.bincount(segment[group_a], minlength=size), np.bincount(segment[group_b], minlength=size),
                  np.bincount(segment, minlength=size), links.astype(np.int64)]
        self.counts = np.concatenate([self.counts, np.stack(counts, axis=1)])
        self.pairs = np.append(self.pairs, (key_a[left] & 0xFFFFFFFF) << 32 | key_b[right] & 0xFFFFFFFF)
        self.times = np.append(self.times, times)
        self.pair_ends = np.append(self.pair_ends, self.pair_ends[-1] + np.cumsum(np.bincount(owner, minlength=size)))


def written_out(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, segment: np.ndarray) -> list[str]:
    """The groups of each segment, like ``a1,a2|b1;a3|b2,b3``."""
    side = np.repeat([0, 1], [len(a), len(b)])
    place = np.concatenate([group_a, group_b]) * 2 + side
    order = np.argsort(place, kind="stable")
    place = place[order]
    group = place // 2
    after = np.select([place[1:] == place[:-1], group[1:] == group[:-1], segment[group[1:]] == segment[group[:-1]]], [0, 1, 2], 3)
    marks = np.array([",", "|", ";", "\n"], object)[after].tolist()
    return "".join(chain.from_iterable(zip(map(str, np.concatenate([a, b])[order].tolist()), [*marks, ""]))).split("\n")


@functools.lru_cache(maxsize=1)
def known_segments(byte_bpe: bytes, piece_bpe: bytes) -> Segments:
    """What this worker has learned in earlier tasks."""
    return Segments(Tokenizers(byte_bpe, piece_bpe))


def read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def in_blocks(docs: pa.Table) -> list[pa.Table]:
    """``docs`` (text) in parts with about ``BLOCK_BYTES`` of text each."""
    block = np.cumsum(pc.fill_null(pc.binary_length(docs["text"]), 0).to_numpy(), dtype=np.int64) // BLOCK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(docs)]
    return [docs.slice(start, end - start) for start, end in zip(edges, edges[1:])]


def texts_in_segments(known: Segments, texts: list[str | None]) -> tuple[list[np.ndarray], list[str]]:
    """The numbers of each text's segments, and its groups written out. Texts that are null, empty
    or not spelt by the tokens have none."""
    cut = [CUT.split(text) if text else [] for text in texts]
    known.learn(set(chain.from_iterable(cut)))
    numbers = [[known.number[s] for s in segments] for segments in cut]
    groups = [[known.groups[n] for n in found] for found in numbers]
    return ([np.array([] if None in g else n, np.int64) for n, g in zip(numbers, groups)], ["" if None in g else ";".join(g) for g in groups])


def facing_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """(row, groups) for each row of ``docs`` (text), packed in ``row``: the ids that face each
    other, like ``a1,a2|b1;a3|b2,b3``. The tokenizers are given by their files' paths."""
    files = read(byte_bpe), read(piece_bpe)

    @F.arrow_udf("string")
    def groups(texts: pa.Array) -> pa.Array:
        known = known_segments(*files)
        blocks = in_blocks(pa.table({"text": texts}))
        return pa.array(chain.from_iterable(texts_in_segments(known, block["text"].to_pylist())[1] for block in blocks), pa.string())

    return docs.select(F.struct("*").alias("row"), groups("text").alias("groups"))


def link_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its numbers of tokens, groups, and links: pairs of
    tokens in one group. The tokenizers are given by their files' paths.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256. A pair's
    count is the number of rows that link it; ``count_sum`` adds it up over the links, and
    ``n_best`` are those whose count no other partner of their first token exceeds. All are 0
    and the digest is empty if a text is null, empty or not spelt by the tokens.
    """
    files = read(byte_bpe), read(piece_bpe)

    def link(docs: pa.Table) -> pa.Table:
        return pa.concat_tables([link_block(block) for block in in_blocks(docs)])

    def link_block(docs: pa.Table) -> pa.Table:
        known = known_segments(*files)
        numbers, groups = texts_in_segments(known, docs["text"].to_pylist())
        lengths = np.diff(known.pair_ends)
        pairs, times = [], []
        for found in numbers:
            place = stretches(known.pair_ends[found], lengths[found])
            pair, which = np.unique(known.pairs[place], return_inverse=True)
            pairs.append(pair)
            times.append(np.bincount(which, known.times[place], len(pair)).astype(np.int64))
        counts = np.array([known.counts[found].sum(axis=0) for found in numbers])
        digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
        return pa.table({"shard": docs["shard"], "doc_id": docs["doc_id"].cast(pa.int64()),
                         **{name: counts[:, i] for i, name in enumerate(COUNTS)}, "groups_sha256": pa.array(digests, pa.string()),
                         "pairs": pa.array(pairs, pa.list_(pa.int64())), "times": pa.array(times, pa.list_(pa.int64()))})

    def weigh(docs: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["pair"].to_numpy())
        known, held, best = (answers[name].to_numpy()[order] for name in ("pair", "held", "best"))
        pairs, times = (docs[name].combine_chunks() for name in ("pairs", "times"))
        place, times = np.searchsorted(known, pairs.flatten().to_numpy()), times.flatten().to_numpy()
        ends = np.cumsum([0, *pairs.value_lengths().to_pylist()])
        best, total = (np.diff(np.concatenate([[0], np.cumsum(times * of[place])])[ends]) for of in (best, held))
        columns = {"n_best": best, "count_sum": total}
        return pa.table({name: columns[name] if name in columns else docs[name] for name in [f.split()[0] for f in RESULT.split(", ")]})

    shards = shard(docs)
    name = f"links_{uuid.uuid4().hex[:12]}"
    (shards.docs.groupBy("shard").applyInArrow(link, LINKED).write.option("path", work_path(docs.sparkSession, "links"))
     .option("compression", "zstd").bucketBy(shards.buckets, "shard").saveAsTable(name))
    linked = docs.sparkSession.table(name)
    asked = written(linked.select("shard", F.explode("pairs").alias("pair")).groupBy("shard", "pair").agg(F.count(F.lit(1)).alias("held")), "pairs")
    totals = asked.groupBy("pair").agg(F.sum("held").alias("held"))
    highest = F.max("held").over(Window.partitionBy(F.shiftright("pair", 32)))
    answers = asked.select("shard", "pair").join(totals.withColumn("best", (F.col("held") == highest).cast("long")), "pair")
    return linked.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(weigh, RESULT)


def linked_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers face each other in every document. Their files lie in
    ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return link_tokens(load(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
