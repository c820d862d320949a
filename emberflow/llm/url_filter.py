"""Filtering pages by their url, with any number of rules.

A rule is a site, written ``host/path``, or a pattern. A site fits its host and all
subdomains where the path begins with the site's. A pattern fits anywhere in the url,
whatever its case: ``*`` stands for any text, and ``^`` for the start, the end or a
character that is neither letter nor digit.

Each rule is filed under the rarest word, by how often the urls have it, that every url it
fits must hold whole. The words of a url fetch the rules filed under them, and only those
rules are compared with the url, as regular expressions.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, functions as F

from emberflow.llm.rows import written
from emberflow.sources.tables import load

ALLOW, BLOCK = "allow", "block"
SITES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
#: Words of gambling, adult, drug and advertising sites.
PATTERNS = {f"^{word}^": BLOCK for word in ("ads", "adult", "bets", "casino", "escort", "pharmacy", "pills", "poker", "porn",
                                            "sex", "spam", "viagra", "xxx")}
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
WILD = {"*": ".*", "^": "(?:^|[^a-z0-9]|$)"}


def literal(text: str) -> str:
    """A regular expression for exactly ``text``."""
    return "".join(c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text)


def compiled(rule: str, site: bool) -> tuple[str, list[str]]:
    """The regular expression of a rule, and the words that every url it fits holds whole."""
    if site:
        host, slash, path = rule.partition("/")
        regex = r"^(?:[^/]*\.)?" + literal(host.translate(LOWER)) + (literal(slash + path) or "(?![^/])")
        rule = f"/{host}/{path}"
    else:
        regex = "".join(WILD.get(c) or literal(c) for c in rule.translate(LOWER))
    return f"(?s){regex}", re.findall("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", rule.translate(LOWER))


def lowered(text):
    """``text`` with A to Z in lower case and all else unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words_of(url):
    """The distinct words of a url, and the empty word."""
    return F.array_union(F.split(lowered(url), "[^a-z0-9]+"), F.array(F.lit("")))


def rule_index(urls: DataFrame, sites: dict[str, str], patterns: dict[str, str]) -> DataFrame:
    """(rule, site, verdict, regex, word) for rules and their verdicts, filed by the words of
    ``urls`` (url). A rule without a whole word goes under the empty one, which every url has."""
    rows = [(rule, site, verdict, *compiled(rule, site)) for site, rules in ((True, sites), (False, patterns))
            for rule, verdict in rules.items()]
    rules = urls.sparkSession.createDataFrame(rows, "rule string, site boolean, verdict string, regex string, words array<string>")
    words = rules.select(F.explode("words").alias("word")).distinct()
    counts = (urls.select(F.explode(words_of(F.col("url"))).alias("word")).join(words, "word")
              .groupBy("word").agg(F.count(F.lit(1)).alias("urls")))
    filed = (rules.withColumn("word", F.explode_outer("words")).join(counts, "word", "left")
             .groupBy("rule", "site", "verdict", "regex")
             .agg(F.coalesce(F.min_by("word", F.struct(F.coalesce("urls", F.lit(0)), "word")), F.lit("")).alias("word")))
    return written(filed, "url-rules")


def judge(pages: DataFrame, sites: dict[str, str], patterns: dict[str, str]) -> DataFrame:
    """(row, host, path, rule, pattern, verdict) for each row of ``pages`` (url), packed in ``row``.

    Of the sites that fit, the longest decides; ``rule`` names it. Without one the patterns
    do: one that allows beats those that block, and then the longest is named in ``pattern``.
    Other pages are allowed. Host and path are empty if a url is null or has no ``://``;
    then no site fits. Equal urls are judged once.
    """
    url = F.col("url")
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    urls = pages.select("url").where("url is not null")
    text = F.when(F.col("site"), F.concat(lowered(host), path)).otherwise(lowered(url))
    fitting = (urls.distinct().select("url", F.explode(words_of(url)).alias("word"))
               .join(rule_index(urls, sites, patterns), "word").where(F.rlike(text, F.col("regex"))))
    rank = F.struct("site", (~F.col("site") & (F.col("verdict") == ALLOW)).alias("exception"), F.length("rule").alias("length"), "rule", "verdict")
    best = fitting.groupBy(url.alias("judged")).agg(F.max(rank).alias("best"))
    return (pages.select(F.struct("*").alias("row"), "url").join(best, url == F.col("judged"), "left")
            .select("row", lowered(host).alias("host"), path.alias("path"), F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
                    F.when(~F.col("best.site"), F.col("best.rule")).alias("pattern"),
                    F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict")))


def keep_allowed(pages: DataFrame, sites: dict[str, str] = SITES, patterns: dict[str, str] = PATTERNS) -> DataFrame:
    """The rows of ``pages`` whose url no rule blocks."""
    return judge(pages, sites, patterns).where(F.col("verdict") == ALLOW).select("row.*")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by its url, and which site or pattern decides."""
    pages = load(spark, base_dir, "pages").select("page_id", "url")
    return judge(pages, SITES, PATTERNS).select("row.page_id", "host", "path", "rule", "verdict", "pattern")
