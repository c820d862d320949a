"""A word-pair language model with Katz backoff, trained and applied on a sharded corpus.

The probability of a word after another comes from the count of the pair, discounted by
Good and Turing's rule. What the discounts free goes to the pairs that were never seen,
in proportion to the words' own probabilities, which are made the same way; the last
step is a single unknown word. The backoff weight of each context is computed from all
its pairs, so the probabilities after every context add up to one.

Counts live in tables that are split by key, one part per bucket, and grow with the corpus.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from emberflow.llm.exchange import Keys, Shards, ask, combined, converse, messages, mixed, shard, tallied, visit
from emberflow.sources.tables import load

WORDS, PAIRS, CONTEXTS = "words", "pairs", "contexts"
#: Counts are whole numbers. Of a context, the real part is the discounted count of its pairs
#: and the imaginary part the probability that its followers have as single words.
KINDS = {WORDS: np.dtype(np.int64), PAIRS: np.dtype(np.int64), CONTEXTS: np.dtype(np.complex128)}
#: Counts above this are taken as they are.
TRUSTED = 5
#: Each context gives unseen words at least this count, even if all its pairs are trusted.
RESERVED = 0.5
END, BEGIN = (xxhash.xxh64_intdigest(mark) for mark in (b"\n end", b"\n begin"))  # no word has a blank


def is_training(doc_id: int | None) -> bool:
    """Nine documents in ten train the model; a row without doc_id does too."""
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 != 0


def count_tally(counts: np.ndarray) -> list[int]:
    """How many keys were seen once, twice and so on to ``TRUSTED`` + 1; all seen; their sum."""
    exact = np.bincount(np.minimum(counts, TRUSTED + 2), minlength=TRUSTED + 3)
    return [*exact[1:TRUSTED + 2].tolist(), int((counts > 0).sum()), int(counts.sum())]


def discounts(seen: list[int]) -> np.ndarray:
    """What is left of a count r, as a share, for r from 0 to ``TRUSTED`` + 1 (and above).

    Where the numbers of rare keys are too irregular for Good and Turing's rule, half a
    count is taken off instead.
    """
    left = np.ones(TRUSTED + 2)
    beyond = (TRUSTED + 1) * seen[TRUSTED] / seen[0] if seen[0] else 1.0
    for r in range(1, TRUSTED + 1):
        share = 0.0
        if seen[r - 1] and beyond < 1:
            share = ((r + 1) * seen[r] / (r * seen[r - 1]) - beyond) / (1 - beyond)
        left[r] = share if 0 < share < 1 else (r - 0.5) / r
    return left


@dataclass
class Corpus:
    """Totals over all training text."""

    words: list[int]
    pairs: list[int]

    @property
    def tokens(self) -> int:
        return self.words[-1]

    @property
    def vocabulary(self) -> int:
        return self.words[-2]

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Of words with these counts. All unseen words together are one unknown word."""
        left = discounts(self.words)
        freed = sum((1 - left[r]) * r * self.words[r - 1] for r in range(1, TRUSTED + 1))
        total = self.tokens + RESERVED
        return np.where(counts > 0, left[np.minimum(counts, TRUSTED + 1)] * counts, freed + RESERVED) / total


class Tokens:
    """The tokens of a shard: the words of each text in lower case, then an end."""

    def __init__(self, docs: pa.Table):
        digest = xxhash.xxh64_intdigest
        parts, before = [], []
        for text in docs["text"].cast(pa.binary()).to_pylist():
            hashes = [digest(w) for w in text.lower().split()] if text else []
            parts.append(np.array([*hashes, END], np.uint64))
            before.append(np.array([BEGIN, *hashes], np.uint64))
        self.lengths = np.array([len(p) for p in parts], np.int64)
        self.words, self.contexts = np.concatenate(parts), np.concatenate(before)
        self.training = np.array([is_training(i) for i in docs["doc_id"].to_pylist()], bool)
        self.counted = np.repeat(self.training, self.lengths).astype(np.int64)
        self.word_keys = Keys(mixed(self.words))
        self.pair_keys = Keys(mixed(self.contexts, self.words))

    def count_messages(self, shard_number: int, buckets: int) -> pa.Table:
        """Training counts of all words and pairs."""
        return pa.concat_tables([messages(shard_number, name, keys.distinct, keys.combine(self.counted, np.add), buckets)
                                 for name, keys in ((WORDS, self.word_keys), (PAIRS, self.pair_keys))])

    def context_question(self, known: dict, corpus: Corpus) -> tuple[np.ndarray, np.ndarray]:
        """For every context: the pairs that this shard speaks for."""
        first = self.pair_keys.order[self.pair_keys.starts]
        counts, owned = known[PAIRS] >> 1, known[PAIRS] & 1
        probability = corpus.word_probability(self.word_keys.spread(known[WORDS] >> 1)[first])
        share = discounts(corpus.pairs)[np.minimum(counts, TRUSTED + 1)] * counts + 1j * probability
        contexts = Keys(mixed(self.contexts[first]))
        return contexts.distinct, contexts.combine(np.where((owned > 0) & (counts > 0), share, 0), np.add)

    def scores(self, known: dict, corpus: Corpus) -> dict[str, np.ndarray]:
        """Per document: tokens, known tokens, and the log10 probabilities of both models."""
        counts = self.word_keys.spread(known[WORDS] >> 1)
        starts = np.cumsum(self.lengths) - self.lengths
        # The word before has the count before; a text begins as often as one ends.
        followed = np.concatenate([[0], counts[:-1]])
        followed[starts] = counts[starts + self.lengths - 1]
        pair_counts = self.pair_keys.spread(known[PAIRS] >> 1)
        context = Keys(mixed(self.contexts)).spread(known[CONTEXTS])
        alone = corpus.word_probability(counts)
        total = followed + RESERVED
        unseen = np.maximum(1 - context.real / total, 0) / np.maximum(1 - context.imag, 1e-12)
        seen = discounts(corpus.pairs)[np.minimum(pair_counts, TRUSTED + 1)] * pair_counts / total
        chance = np.where(pair_counts > 0, seen, unseen * alone)
        base = (counts + 0.1) / (corpus.tokens + 0.1 * (corpus.vocabulary + 1))
        return {"n_tokens": self.lengths, "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(np.log10(chance), starts)}


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of each row of ``docs`` (doc_id, text) under a model of its training part.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (smoothed single
    words) and score. A null or empty text is a lone end. Without any training text all
    tokens are unknown.
    """
    shards: Shards = shard(docs)
    buckets = shards.buckets
    shards = converse(shards, "counts", lambda docs, _: Tokens(docs).count_messages(docs["shard"][0].as_py(), buckets),
                      combined(np.add, np.int64, count_tally, own=True), {})
    nothing = count_tally(np.zeros(0, np.int64))
    corpus = Corpus(tallied(shards, WORDS) or nothing, tallied(shards, PAIRS) or nothing)
    kinds = {WORDS: KINDS[WORDS], PAIRS: KINDS[PAIRS]}
    shards = ask(shards, CONTEXTS, lambda docs, known: Tokens(docs).context_question(known, corpus),
                 combined(np.add, np.complex128), kinds)

    def score(docs: pa.Table, known: dict) -> pa.Table:
        tokens = Tokens(docs)
        columns = tokens.scores(known, corpus)
        return pa.table({"doc_id": docs["doc_id"].cast(pa.int64()), "held_out": pa.array(~tokens.training),
                         **{name: pa.array(columns[name]) for name in ("n_tokens", "n_known")},
                         "train_tokens": pa.array([corpus.tokens] * docs.num_rows, pa.int64()),
                         **{name: pa.array(columns[name]) for name in ("base_score", "score")}})

    return visit(shards, score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                "base_score double, score double", KINDS)


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is, by a model learned from nine tenths of them."""
    return score_texts(load(spark, base_dir, "documents"))
