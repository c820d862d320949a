"""Language identification by compression.

A text is encoded with one zstandard compressor per language, each primed with raw
sample text of that language. The language whose dictionary gives the fewest bytes is
the prediction; when the runner-up is almost as short, the text is rejected.

Whole texts are encoded, in pieces of ``PIECE_BYTES``: in a long text the compressor
would otherwise learn from the text itself and the dictionary would stop mattering.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from emberflow.llm.rows import limit_batches
from emberflow.sources.tables import load

UNDETERMINED = "und"
PIECE_BYTES = 1000
LEVEL = 6


def language_dictionaries(labelled: DataFrame, dictionary_bytes: int = 64 * 1024,
                          excerpt_chars: int = 300) -> dict[str, bytes]:
    """Sample text per language from rows (text, lang), at most ``dictionary_bytes`` each.

    A hash of the text deals the texts of a language into slots, and each slot gives the
    excerpt with the smallest hash. So the sample is the same on every run, repeated texts
    count once, and no task sees more than its share of a common language. Rows without
    text or lang are left out. The result is bounded by the number of languages.
    """
    slots = 4 * -(-dictionary_bytes // excerpt_chars)
    rows = (labelled.where("text is not null and lang is not null and length(trim(text)) > 0")
            .select("lang", F.substring("text", 1, excerpt_chars).alias("excerpt"), F.xxhash64("text").alias("draw"))
            .groupBy("lang", F.pmod("draw", F.lit(slots)).alias("slot")).agg(F.min_by("excerpt", "draw").alias("excerpt"))
            .orderBy("lang", "slot").collect())
    samples: dict[str, bytearray] = {}
    for row in rows:
        sample = samples.setdefault(row["lang"], bytearray())
        if len(sample) < dictionary_bytes:
            sample += row["excerpt"].encode() + b"\n"
    return {lang: bytes(sample[:dictionary_bytes]) for lang, sample in samples.items()}


def compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, sample in sorted(dictionaries.items()):
        primed = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=LEVEL)
        made[lang] = zstandard.ZstdCompressor(dict_data=primed, level=LEVEL, write_dict_id=False,
                                              write_content_size=False, write_checksum=False)
    return made


def encoded_sizes(text: str, by_language: dict[str, zstandard.ZstdCompressor]) -> list[tuple[int, str]]:
    """(bytes, language), smallest first; equal sizes go to the language first by name."""
    raw = text.encode()
    pieces = [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
    return sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in by_language.items())


def identify(spark: SparkSession, text, dictionaries: dict[str, bytes], min_margin: float = 0.005):
    """A column of (lang, score, margin, accepted) for the text column ``text``.

    ``margin`` is how much larger the runner-up's encoding is, as a share of it, and
    ``score`` is half of one plus ten times the margin, at most 1. ``accepted`` is false when the
    margin is below ``min_margin``. Null texts and texts without a letter get ``und``,
    score 0, and are not accepted, and so does everything when no language was learned.
    """
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(dictionaries)
    primed: dict[str, zstandard.ZstdCompressor] = {}

    @F.arrow_udf("struct<lang:string,score:double,margin:double,accepted:boolean>")
    def guess(texts: pa.Array) -> pa.Array:
        if not primed:
            primed.update(compressors(shared.value))
        rows = []
        for text in texts:
            text = text.as_py()
            if text is None or not primed:
                rows.append((UNDETERMINED, 0.0, 0.0, False))
                continue
            sizes = encoded_sizes(text, primed)
            margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            rows.append((sizes[0][1], min(1.0, 0.5 + 5 * margin), margin, margin >= min_margin))
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, kind in
             zip(zip(*rows), (pa.string(), pa.float64(), pa.float64(), pa.bool_()))] if rows else
            [pa.array([], kind) for kind in (pa.string(), pa.float64(), pa.float64(), pa.bool_())],
            names=["lang", "score", "margin", "accepted"])

    # A text without letters has no language: it goes in as null.
    return guess(F.when(text.rlike(r"\p{L}"), text))


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005) -> DataFrame:
    """The rows of ``docs`` whose language is certain enough, with their columns unchanged."""
    row = docs.select(F.struct("*").alias("row"))
    found = row.withColumn("guess", identify(docs.sparkSession, F.col("row.text"), dictionaries, min_margin))
    return found.where("guess.accepted").select("row.*")


def held_out(doc_id):
    """One document in four is kept from training, chosen by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    Returns doc_id, held_out, lang_pred, score, margin and accepted. Repeated rows are
    predicted alike; a row without doc_id counts as not held out.
    """
    docs = load(spark, base_dir, "documents").select("doc_id", "text", "lang")
    labelled = docs.where(~held_out(F.col("doc_id")))
    dictionaries = language_dictionaries(labelled)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        identify(spark, F.col("text"), dictionaries).alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score",
                    "guess.margin", "guess.accepted"))
