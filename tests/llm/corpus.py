"""Small corpora made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, row string"
WORDS = "river stone cloud ember field lantern market garden winter signal harbour copper violet thunder".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(words))


def corpus(seed: int = 3) -> list[tuple]:
    """Random texts, exact and near copies, a passage that many share, nulls, blanks, repeated
    rows and ids, a very long text, and extra columns named like internal ones."""
    rng = random.Random(seed)
    passage = sentence(rng, 70)
    texts = [sentence(rng, rng.randint(1, 160)) for _ in range(30)]
    texts += [texts[i] for i in (3, 3, 4, 9)] + [texts[5] + " more", "Straße " + texts[6]]
    texts += [f"{sentence(rng, 9)} {passage} {sentence(rng, 9)}" for _ in range(6)]
    texts += [None, "", " \t\n", "a", "a a a a " * 40, sentence(rng, 9000), "Ünïcode çà et là non-break"]
    rng.shuffle(texts)
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", None) for i, t in enumerate(texts)]
    return rows + [rows[7], rows[7], (5, "another text under a used id", None, None, None, None, "y"),
                   (None, passage, "en", "s1", 3, None, None), (None, None, None, None, None, None, None)]


def table(spark, rows: list[tuple], partitions: int = 3):
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def rank(doc_id: int | None) -> int:
    return 2 ** 63 - 1 if doc_id is None else doc_id
