"""Jobs over application log lines: word counts, top words, error mining, text filters,
and the word-count table stored as compressed text and as a sequence file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.functions.text import words
from emberflow.session import work_path
from emberflow.sources.tables import load

# Subsystem keywords counted by the error mining job.
LOG_KEYWORDS = ["dbpool", "webfront", "authsvc", "queue", "mailer", "scheduler"]


def count_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """Frequency of every word: explode, then a map-side-combined count per word."""
    return (lines.select(F.explode(words(F.col(column))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def rank_top(counts: DataFrame, k: int, value: str = "word", count: str = "n",
             word_descending: bool = False) -> DataFrame:
    """The k rows with the highest count, ties broken by the value; adds rank 1..k.

    ``orderBy`` next to ``limit`` plans as a top-k per partition plus one small
    merge, so no full sort happens; the window then only numbers k rows.
    """
    tie = F.col(value).desc() if word_descending else F.col(value).asc()
    top = counts.orderBy(F.col(count).desc(), tie).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col(count).desc(), tie)).alias("rank"),
                      value, count)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of every log line with its number of occurrences."""
    return count_words(load(spark, base_dir, "log_lines").select("line"))


WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_split_to_array(lower(line), '[ \t\n\x0B\f\r]+')) AS word FROM log_lines)
WHERE word <> ''
GROUP BY word
"""


def top_words_from(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """Top-k words of the log-line table stored at ``path``."""
    return rank_top(count_words(spark.read.parquet(path).select("line")), k)


def top_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words across all log lines, ranked, ties by word."""
    return rank_top(count_words(load(spark, base_dir, "log_lines").select("line")), k).select(
        F.col("rank").cast("int"), "word", "n")


TOP_WORDS_SQL = r"""
WITH c AS (""" + WORD_COUNT_SQL + r""")
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 10
"""


def error_keyword_counts(lines: DataFrame, keywords: list[str]) -> DataFrame:
    """Error lines per keyword, in one pass with one conditional count per keyword."""
    line = F.regexp_replace(F.col("line"), "\r$", "")
    errors = (lines.select("file_name", "line_no", line.alias("line"))
              .where((F.instr("line", "\t") > 0)
                     & (F.upper(F.trim(F.substring_index("line", "\t", 1))) == "ERROR"))
              .dropDuplicates(["file_name", "line_no"])
              .select(F.lower(F.expr("substr(line, instr(line, '\t') + 1)")).alias("msg")))
    counts = errors.agg(*[F.count_if(F.col("msg").contains(kw.lower())).alias(f"k{i}")
                          for i, kw in enumerate(keywords)])
    pairs = F.array(*[F.struct(F.lit(kw).alias("keyword"), F.col(f"k{i}").alias("error_lines"))
                      for i, kw in enumerate(keywords)])
    return counts.select(F.inline(pairs))


def log_mining(spark: SparkSession, base_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Keep ERROR lines and count how many mention each keyword (case-insensitive)."""
    return error_keyword_counts(load(spark, base_dir, "log_lines"), keywords or LOG_KEYWORDS)


LOG_MINING_SQL = r"""
WITH l AS (SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM log_lines),
e AS (SELECT lower(substr(line, instr(line, chr(9)) + 1)) AS msg FROM l
      WHERE instr(line, chr(9)) > 0 AND upper(trim(split_part(line, chr(9), 1))) = 'ERROR'),
k AS (SELECT unnest(['dbpool', 'webfront', 'authsvc', 'queue', 'mailer', 'scheduler']) AS keyword)
SELECT keyword, (SELECT count(*) FROM e WHERE contains(e.msg, k.keyword))::BIGINT AS error_lines FROM k
"""


def warn_lines(lines: DataFrame) -> DataFrame:
    """Lines starting with WARN, never mentioning 'timeout' in any case, not blank, and
    holding a tab followed later by a colon."""
    line = F.col("line")
    return (lines.where(line.startswith("WARN")
                        & ~F.lower(line).contains("timeout")
                        & (F.trim(line) != "")
                        & line.rlike("(?s)\t.*:"))
            .select("file_name", "line_no", "line"))


def filter_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prefix, negated substring and pattern filters over log lines."""
    return warn_lines(load(spark, base_dir, "log_lines"))


FILTER_TEXT_SQL = r"""
SELECT file_name, line_no, line FROM log_lines
WHERE starts_with(line, 'WARN') AND NOT contains(lower(line), 'timeout')
  AND trim(line) <> '' AND regexp_matches(line, '(?s)\t.*:')
"""


def write_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts saved as gzip text lines ``word<TAB>n``; returns the lines read back."""
    counts = count_words(load(spark, base_dir, "log_lines").select("line"))
    path = work_path(spark, "word-count-text")
    (counts.select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))
     .write.option("compression", "gzip").text(path))
    return spark.read.text(path)


WRITE_TEXT_SQL = r"""
SELECT word || chr(9) || CAST(n AS VARCHAR) AS value FROM (""" + WORD_COUNT_SQL + r""")
"""


def save_sequence_file(counts: DataFrame, path: str) -> None:
    """Store (word, n) pairs as a Hadoop sequence file of Text keys and LongWritable values."""
    counts.rdd.map(lambda r: (r["word"], r["n"])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text",
                                            "org.apache.hadoop.io.LongWritable")
    return spark.createDataFrame(pairs, "word string, n bigint")


def sequence_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts stored as a key-value sequence file and read back."""
    counts = count_words(load(spark, base_dir, "log_lines").select("line"))
    path = work_path(spark, "word-count-seq")
    save_sequence_file(counts, path)
    return read_sequence_file(spark, path)


SEQUENCE_FILE_SQL = WORD_COUNT_SQL


# External program of the pipe job: print each line's first tab-separated field (its level).
PIPE_COMMAND = ["cut", "-f", "1"]


def pipe_command(spark: SparkSession, base_dir: str, command: list[str] | None = None) -> DataFrame:
    """Each partition's log lines fed through an external program (default: the level
    field), one process per partition; the program's output lines are the result."""
    from emberflow.operators.external import pipe_partitions
    lines = load(spark, base_dir, "log_lines").select(F.regexp_replace("line", "[\r\n]", " ").alias("line"))
    return pipe_partitions(lines, "line", command or PIPE_COMMAND)


PIPE_COMMAND_SQL = r"""
SELECT split_part(regexp_replace(line, '[\r\n]', ' ', 'g'), chr(9), 1) AS line FROM log_lines
"""
