"""From raw documents to a training mix.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps. ``run``
writes every stage's result to the shared work folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberflow.llm import decontamination, disclosure, language_id, mixing, simhash
from emberflow.llm.rows import written
from emberflow.sources.tables import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language is certain, by dictionaries made from the labelled ones."""
    return language_id.keep_identified(docs, language_id.language_dictionaries(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles differ in two bits."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=2)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages that the benchmark tests."""
    return decontamination.decontaminate(docs, load(spark, base_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with personal data, and what would reveal it, masked."""
    return disclosure.sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated so that each source weighs the square root of its size, shuffled."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents under ``base_dir``."""
    docs = load(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
