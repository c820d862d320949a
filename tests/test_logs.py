from pyspark.sql import functions as F

from emberflow.plans import logs
from tests.oracle import assert_same


def test_word_count_matches_sql(spark, sf001):
    assert_same(logs.word_count(spark, sf001), sf001, logs.WORD_COUNT_SQL)


def test_top_words_matches_sql(spark, sf001):
    assert_same(logs.top_words(spark, sf001), sf001, logs.TOP_WORDS_SQL)


def test_log_mining_matches_sql(spark, sf001):
    assert_same(logs.log_mining(spark, sf001), sf001, logs.LOG_MINING_SQL)


def test_filter_text_matches_sql(spark, sf001):
    assert_same(logs.filter_text(spark, sf001), sf001, logs.FILTER_TEXT_SQL)


def test_write_text_and_sequence_file_round_trip(spark, sf001):
    assert_same(logs.write_text(spark, sf001), sf001, logs.WRITE_TEXT_SQL)
    assert_same(logs.sequence_file(spark, sf001), sf001, logs.SEQUENCE_FILE_SQL)


def test_word_count_golden(spark):
    lines = spark.createDataFrame([("apple dog cat",), ("cat apple dog",), ("cat dog cat",)], "line string")
    got = {r.word: r.n for r in logs.count_words(lines).collect()}
    assert got == {"cat": 4, "dog": 3, "apple": 2}


def test_words_split_on_all_whitespace_and_drop_empties(spark):
    lines = spark.createDataFrame([("  A\tb\r\n\x0bc\x0cD  ",), ("",), (None,)], "line string")
    got = sorted(r.word for r in logs.count_words(lines).collect())
    assert got == ["a", "b", "c", "d"]


def test_log_mining_golden(spark):
    rows = [("f", 1, "ERROR\tphp: failed"), ("f", 2, "ERROR\tmysql: down\r"), ("f", 3, "WARN\tmysql: slow"),
            ("f", 4, " error \tMySQL: again"), ("f", 5, "ERROR no tab mysql")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.keyword: r.error_lines for r in logs.error_keyword_counts(lines, ["mysql", "php", "x"]).collect()}
    assert got == {"mysql": 2, "php": 1, "x": 0}
