"""URL filtering: rules for hosts and paths, and for other URLs naive Bayes on the words in them.

Host names often run words together. A unigram model of the pages' words splits each name where the product of
word frequencies is greatest (Viterbi). The words of hosts and paths whose verdict a rule gives then train a
multinomial naive Bayes classifier, which judges the URLs that no rule fits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from sheetfold.llm.textbytes import map_batches
from sheetfold.session import ensure_checkpoint_dir, join_small
from sheetfold.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
# Most URL words that every task holds in memory, by frequency; others are looked up by a join.
MAX_WORDS = 50_000
_LONGEST_WORD = 24
_RUN = re.compile(r"[^\W\d_]+|\d+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``place`` is a host and the start of a path, such as ``example.org/es/``."""

    verdict: str
    place: str


# Sections of the crawl whose quality is known.
CRAWL_RULES = (
    Rule(ALLOW, "org/"), Rule(BLOCK, "example.org/es/"), Rule(BLOCK, "example.org/en/1"), Rule(ALLOW, "com/fr/"), Rule(BLOCK, "com/de/"),
)


def url_part(url: Column, group: int) -> Column:
    """The host (1) or path (2) of a URL, without query and fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The place of the longest rule that fits a host or its parent domain and the start of the path, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule.place), rule.place)):
        domain, _, start = rule.place.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        chosen = F.when(fits, rule.place).otherwise(chosen)
    return chosen


class Segmenter:
    """Splits names into words by their frequencies; letters that no word covers stay together.

    ``counts`` needs only words that occur in the names, if ``total`` gives the count of all words.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self._cost = {word: math.log(total / count) for word, count in counts.items() if count > 0}
        self._unknown = math.log(total) + 5

    def split(self, name: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            choices = [(best[end - 1][0] + self._unknown, end - 1)]
            for start in range(max(0, end - _LONGEST_WORD), end):
                cost = self._cost.get(name[start:end])
                if cost is not None:
                    choices.append((best[start][0] + cost, start))
            best.append(min(choices))
        words, end, joined = [], len(name), False
        while end:
            word = name[best[end][1] : end]
            unknown = word not in self._cost
            if unknown and joined:
                words[-1] = word + words[-1]
            else:
                words.append(word)
            end, joined = best[end][1], unknown
        return words[::-1]


def host_runs(host: str) -> list[str]:
    """The runs of letters or digits in a host name, without its last label."""
    return [run for name in host.split(".")[:-1] for run in _RUN.findall(name)]


def path_words(path: str) -> list[str]:
    """Marked words of a path; numbers count by their length."""
    return [f"path:{'#' * min(len(run), 12)}" if run.isdigit() else f"path:{run}" for run in _RUN.findall(path.lower())]


def page_words(pages: DataFrame, html: str = "html") -> DataFrame:
    """All lower-case words in the text of pages, tags left out: ``word`` and ``count``."""
    plain = F.lower(F.regexp_replace(F.col(html), r"(?s)<[^>]*>", " "))
    words = pages.select(F.explode(F.regexp_extract_all(plain, F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    return words.where(F.length("word").between(2, _LONGEST_WORD)).groupBy("word").count()


def host_words(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Marked words of each distinct ``host``: its last label whole, the others split by the word counts.

    Only words that occur in a host name are looked up and reach the task that splits it.
    """

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for host in batch.column(0).to_pylist():
            found = {run[i:j] for run in host_runs(host) for i in range(len(run)) for j in range(i + 1, min(len(run), i + _LONGEST_WORD) + 1)}
            yield pa.RecordBatch.from_arrays([pa.array([host] * len(found), pa.string()), pa.array(list(found), pa.string())], names=["host", "word"])

    def split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = []
        for host, known in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            segmenter = Segmenter({x["word"]: x["count"] for x in known or ()}, total)
            words.append([f"top:{host.split('.')[-1]}", *(f"host:{word}" for run in host_runs(host) for word in segmenter.split(run))])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], names=["host", "host_words"])

    total = word_counts.agg(F.sum("count")).first()[0] or 0
    known = map_batches(hosts, "host string, word string", cut).join(word_counts, "word")
    known = known.groupBy("host").agg(F.collect_list(F.struct("word", "count")).alias("known"))
    return map_batches(hosts.join(known, "host", "left").select("host", "known"), "host string, host_words array<string>", split)


def judge_urls(
    urls: DataFrame, rules: Iterable[Rule], word_counts: DataFrame | dict[str, int], key: str = "page_id", url: str = "url", max_words: int = MAX_WORDS
) -> DataFrame:
    """Judge every URL: ``key``, ``host``, ``path``, ``rule``, ``verdict``, and ``score`` where no rule fits.

    ``score`` is the classifier's log odds for allowing; 0 or more allows. Classes count alike, however many URLs
    taught each. A null URL, or one without ``://``, has an empty host and path and is judged like others without
    words. Repeated or null keys give a row each; other columns are left out. ``max_words`` bounds what tasks hold in
    memory and never changes a result.
    """
    spark, rules = urls.sparkSession, tuple(rules)
    ensure_checkpoint_dir(spark)
    if isinstance(word_counts, dict):
        word_counts = spark.createDataFrame(list(word_counts.items()), "word string, count long")
    host = F.translate(url_part(F.col(url), 1), _UPPER, _LOWER)
    parts = urls.select(F.col(key), host.alias("host"), url_part(F.col(url), 2).alias("path"))
    parts = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in (rule.place, rule.verdict)]) if rules else None
    parts = parts.withColumn("verdict", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))
    hosts = host_words(parts.select("host").distinct().checkpoint(), word_counts.checkpoint()).checkpoint()
    parts = join_small(parts, hosts, "host", small_rows_bound=hosts.count())

    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [[*words, *path_words(path)] for words, path in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column(2)], names=["words", "verdict"])

    taught = map_batches(parts.where("rule IS NOT NULL").select("host_words", "path", "verdict"), "words array<string>, verdict string", read)
    allowed = F.sum(F.when(F.col("verdict") == ALLOW, 1).otherwise(0))
    counts = taught.select("verdict", F.explode("words").alias("word")).groupBy("word").agg(allowed.alias("allow"), F.count("*").alias("all")).checkpoint()
    distinct, good, every = (x or 0 for x in counts.agg(F.count("*"), F.sum("allow"), F.sum("all")).first())
    allow, block = (F.col("allow") + 1) / (good + distinct + 1), (F.col("all") - F.col("allow") + 1) / (every - good + distinct + 1)
    learnt = counts.select("word", "all", (F.log(allow) - F.log(block)).alias("odds"))
    odds = {r["word"]: r["odds"] for r in learnt.orderBy(F.desc("all"), "word").limit(max_words).collect()}
    complete = distinct <= max_words
    schema = parts.select(key, "host", "path", "rule", "verdict").schema.add("score", "double").add("rest", ArrayType(StringType()))

    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        score, rest = [], []
        for path, ruled, words in zip(*(batch.column(i).to_pylist() for i in (2, 4, 5)), strict=True):
            words = [] if ruled else [*words, *path_words(path)]
            score.append(None if ruled else math.fsum(odds.get(word, 0.0) for word in words))
            rest.append([] if complete else [word for word in words if word not in odds])
        columns = [*batch.columns[:5], pa.array(score, pa.float64()), pa.array(rest, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    judged = map_batches(parts.select(key, "host", "path", "rule", "verdict", "host_words"), schema, judge)
    if not complete:
        # Equal URLs have the same words, which are looked up once.
        judged = judged.checkpoint()
        rest = judged.where(F.size("rest") > 0).dropDuplicates(["host", "path"]).select("host", "path", F.explode("rest").alias("word"))
        rest = rest.join(learnt, "word").groupBy("host", "path").agg(F.sum("odds").alias("more"))
        judged = judged.join(rest, ["host", "path"], "left").withColumn("score", F.col("score") + F.coalesce("more", F.lit(0.0)))
    verdict = F.coalesce("verdict", F.when(F.col("score") >= 0, ALLOW).otherwise(BLOCK))
    return judged.select(key, "host", "path", "rule", verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, from the crawl's rules and what they teach."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, CRAWL_RULES, page_words(pages))
