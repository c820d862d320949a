"""Removing personal data, and the words that would give it away.

Identifiers (email, network address, payment card, phone) are found by pattern. Each
distinct identifier is a protected entity. How strongly a word reveals an entity is
measured over the whole corpus: it is the pointwise mutual information of the two as a
share of the entity's own information content,

    1 - log(occurrences of the word / those near the entity) / log(words / words near the entity),

which is 1 for a word that is only seen beside that entity and about 0 for a word that is
seen everywhere. In all texts, whether they hold the identifier or not, words above ``REMOVE``
are removed and words above ``GENERALISE`` are replaced by a general term.

A word seen beside an entity in few texts may be there by chance. The estimate is smoothed as
if the word were also seen elsewhere, (``SCARCE`` / texts)² times as often as beside the entity.
Only different texts count for this, so copies of one text are not further evidence. In a large
corpus, many entities have some rare word beside them. One text is therefore only evidence
against a word that no other text holds, or where hardly any text is made of words so rare.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StringType

from emberflow.llm.rows import limit_batches, with_identity, with_text, written
from emberflow.sources.tables import load

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Emails and addresses are runs with a group that makes them one. A run without it is passed
# over in one step: trying each of its characters as a start would take quadratic time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"\b[^\W\d_]{3,}\b")

REACH = 5  # words on either side of an entity that count as near it
REACH_CHARS = 120
SCARCE = 2
CHANCE = 0.01  # words that rare are expected beside one entity in so many, or fewer
GENERALISE = 0.8
REMOVE = 0.95
#: Words are looked up by a hash in a table of so many slots, whatever the number of terms.
SLOTS = 1 << 24
MOST_KNOWN = 1 << 18  # words a Python worker remembers


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every identifier in code points, in order. Each kind takes
    its leftmost matches; one that fails its check is dropped and not tried again."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if m[1] and all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def words_near(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """The words near each identifier. ``first`` is 1 where the text has such a pair for the first
    time, else 0."""
    near, pairs = [], set()
    for start, _, end in spans:
        before = max(0, start - REACH_CHARS)
        words = [*[(m[0].lower(), m.start(), m.end()) for m in WORD.finditer(text, before, start)][-REACH:],
                 *[(m[0].lower(), m.start(), m.end()) for m in WORD.finditer(text, end, end + REACH_CHARS)
                   if m.end() < end + REACH_CHARS][:REACH]]  # not one that the reach cuts short
        words = [w for w in words if not any(a < w[2] and w[1] < b for a, _, b in spans)]
        entity = text[start:end].lower()
        for term, _, _ in words:
            near.append({"entity": entity, "term": term, "first": int((entity, term) not in pairs)})
            pairs.add((entity, term))
    return near


def scanned(text):
    """A column of (words, spans, near) for the text column ``text``."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())]))
    near_word = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string()), ("first", pa.int64())]))

    @F.arrow_udf("struct<words:bigint,spans:array<struct<start:bigint,kind:bigint,end:bigint>>,"
                 "near:array<struct<entity:string,term:string,first:bigint>>>")
    def scan(texts: pa.Array) -> pa.Array:
        words, spans, near = [], [], []
        for text in texts:
            text = text.as_py() or ""
            found = find_identifiers(text)
            words.append(text.count(" ") + 1)
            spans.append([{"start": a, "kind": kind, "end": b} for a, kind, b in found])
            near.append(words_near(text, found) if found else [])
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(spans, span), pa.array(near, near_word)],
                                          names=["words", "spans", "near"])

    return scan(text)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, occurrences, holders) for each word in ``docs`` (text): how often it stands outside
    identifiers, and in how many rows."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        holders: Counter[str] = Counter()

        def result() -> pa.RecordBatch:
            words = [pa.array([w.lower() for w in total], pa.string()), pa.array(total.values(), pa.int64()),
                     pa.array([holders[w] for w in total], pa.int64())]
            return pa.RecordBatch.from_arrays(words, names=["word", "occurrences", "holders"])

        for batch in batches:
            for text in batch["text"]:
                text = text.as_py() or ""
                for start, _, end in find_identifiers(text):
                    text = text[:start] + "_" * (end - start) + text[end:]
                words = WORD.findall(text)
                total.update(words)
                holders.update(set(words))
            if len(total) > MOST_KNOWN:
                yield result()
                total.clear()
                holders.clear()
        yield result()

    counts = docs.select("text").mapInArrow(counted, "word string, occurrences bigint, holders bigint")
    return counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"), F.sum("holders").alias("holders"))


def disclosing_terms(docs: DataFrame, near: DataFrame, words: int) -> DataFrame:
    """(entity, term, disclosure) for the terms that reveal an entity at least ``GENERALISE``.

    ``near`` has a row (text_hash, entity, term, first) for each word beside an identifier, and
    ``words`` is the size of the corpus. Occurrences are counted over all of ``docs``.
    """
    texts = near.groupBy("entity", "term", "text_hash").agg(F.count(F.lit(1)).alias("together"), F.sum("first").alias("rows"))
    pairs = texts.groupBy("entity", "term").agg(F.sum("together").alias("together"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("texts"))
    around = near.groupBy(F.col("entity").alias("named")).agg(F.count(F.lit(1)).alias("around"))
    beside = near.groupBy(F.col("term").alias("by")).agg(F.count(F.lit(1)).alias("beside"))

    def disclosure(occurrences):
        alone = F.log(F.greatest(occurrences, F.col("together")) / F.col("together") + F.pow(SCARCE / F.col("texts"), F.lit(2)))
        return 1 - alone / F.log(F.greatest(F.lit(words) / F.col("around"), F.lit(2.0)))

    # A word occurs at least as often as it stands beside any entity. That already rules out
    # the pairs with common words.
    seen = written(pairs.join(around, F.col("entity") == F.col("named"))
                   .join(beside, F.col("term") == F.col("by")).where(disclosure(F.col("beside")) >= GENERALISE)
                   .select("entity", "term", "together", "rows", "texts", "around"), "pairs")
    counts = written(count_words(docs), "words").withColumn("rarity", F.ceil(F.log2("occurrences")))
    # At most 64 rows: how much of the corpus is made of words as rare, by powers of two.
    share = (counts.groupBy("rarity").agg(F.sum("occurrences").alias("held"))
             .select("rarity", (F.sum("held").over(Window.orderBy("rarity")) / words).alias("share")))
    by_chance = (F.col("texts") == 1) & (F.col("holders") > F.col("rows")) & (F.col("around") * F.col("share") > CHANCE)
    return (seen.join(counts, F.col("term") == F.col("word")).join(F.broadcast(share), "rarity").where(~by_chance)
            .select("entity", "term", disclosure(F.col("occurrences")).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALISE))


def places(text, terms: DataFrame):
    """A column of the places (term, start, end) in ``text`` of all words that may be among
    ``terms``: a few others share a slot with one. Words within identifiers are left out."""
    slot = F.xxhash64("term").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")
    taken = np.zeros(SLOTS, bool)
    taken[terms.select(slot).distinct().toArrow()["slot"].to_numpy()] = True
    shared = terms.sparkSession.sparkContext.broadcast(taken.tobytes())
    kind = pa.list_(pa.struct([("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    others: set[str] = set()  # words without a slot

    @F.arrow_udf("array<struct<term:string,start:bigint,end:bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            text = text.as_py() or ""
            new = set(WORD.findall(text)) - others
            wanted = {w for w in new if shared.value[xxhash.xxh64_intdigest(w.lower(), 42) % SLOTS]}
            if len(others) > MOST_KNOWN:
                others.clear()
            others.update(new - wanted)
            found.append([])
            if wanted:
                hidden = bytearray(len(text))
                for start, _, end in find_identifiers(text):
                    hidden[start:end] = b"\1" * (end - start)
                found[-1] = [{"term": m[0].lower(), "start": m.start(), "end": m.end()} for m in WORD.finditer(text)
                             if m[0] in wanted and not any(hidden[m.start():m.end()])]
        return pa.array(found, kind)

    return find(text)


def find_disclosures(docs: DataFrame) -> DataFrame:
    """(id, text_hash, doc_id, spans, terms) for each row of ``docs`` (doc_id, text).

    ``spans`` are the identifiers (start, kind, end) and ``terms`` the words that reveal
    these or those of other texts (start, end, disclosure), both in code points. Null and empty texts have none.
    The first two columns name the row as :func:`emberflow.llm.rows.with_identity` does.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    found = written(with_identity(docs).select("id", "text_hash", "row.doc_id", scanned(F.col("row.text")).alias("scan"))
                    .select("id", "text_hash", "doc_id", "scan.*"), "identifiers")
    near = found.select("id", "text_hash", F.explode("near").alias("near")).select("id", "text_hash", "near.*")
    words = found.agg(F.sum("words")).first()[0] or 0
    revealing = written(disclosing_terms(docs, near, words).groupBy("term").agg(F.max("disclosure").alias("disclosure")), "terms")
    terms = (with_identity(docs).select("id", "text_hash", F.explode(places(F.col("row.text"), revealing)).alias("place"))
             .select("id", "text_hash", "place.*").join(revealing, "term")
             .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "end", "disclosure"))).alias("terms")))
    return (found.drop("near", "words").join(terms, ["id", "text_hash"], "left")
            .withColumn("terms", F.coalesce("terms", F.array().cast(terms.schema["terms"].dataType))))


@F.arrow_udf(StringType())
def masked(texts: pa.Array, spans: pa.Array, terms: pa.Array) -> pa.Array:
    """The texts with identifiers replaced by their kind, and revealing terms by a general
    term or nothing. Of overlapping spans the first counts, and is widened."""
    cleaned = []
    for text, found, near in zip(texts.to_pylist(), spans.to_pylist(), terms.to_pylist()):
        marks = [(s["start"], s["end"], f"[{KINDS[s['kind']]}]") for s in found or []]
        marks += [(t["start"], t["end"], "" if t["disclosure"] >= REMOVE else "[term]") for t in near or []]
        parts, at = [], 0
        for start, end, label in sorted(marks):
            if start >= at:
                parts += [text[at:start], label]
            at = max(at, end)
        cleaned.append("".join([*parts, text[at:]]) if marks else text)
    return pa.array(cleaned, pa.string())


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in its texts. No row goes, and texts without
    identifiers or revealing terms stay as they are."""
    marks = (find_disclosures(docs).where((F.size("spans") > 0) | (F.size("terms") > 0))
             .dropDuplicates(["id", "text_hash"]).select("id", "text_hash", "spans", "terms"))
    joined = with_identity(docs).join(marks, ["id", "text_hash"], "left")
    text = F.when(F.col("spans").isNotNull(), masked("row.text", "spans", "terms")).otherwise(F.col("row.text"))
    return with_text(joined.select("row.*", text.alias("__masked")), F.col("__masked")).drop("__masked")


def listed(spans):
    """kind:start:end of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*KINDS, TERM)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"].cast("int")), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """What personal data each document holds.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the identifiers'
    spans), spans (these and the revealing terms) and n_terms.
    """
    found = find_disclosures(load(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), F.lit(len(KINDS)).cast("long").alias("kind"), t["end"].alias("end")))
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
                        F.sha2(listed("spans"), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("spans", terms))).alias("spans"),
                        F.size("terms").cast("long").alias("n_terms"))
