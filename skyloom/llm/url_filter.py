"""URL rules kept in cascades of Bloom filters.

A Bloom filter may take a key for listed that is not.  But all keys that the corpus can ask about are
known beforehand: the host of each URL and its parents, with the beginnings of its path.  So a second
filter holds those of them that the first one gets wrong, a third the listed keys that the second gets
wrong, and so on until none is left.  Membership is then exact for this corpus, and a lookup is plain
arithmetic on a few constants, without a join.

Where no rule fits, the words of the host decide: some name what a training corpus should not hold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.common import free_names, stored

#: Rules as host and beginning of the path.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Runs of whole words in a host that mark it as unwanted, by what such hosts offer.  Words that are as common on
#: other hosts (free, cheap, adult, track) stand here only with the word that makes them telling.
UNWANTED = {
    "gambling": ["casino", "casinos", "bets", "betting", "gambling", "jackpot", "poker", "roulette", "sportsbook"],
    "adult": ["adult-x", "adult-video", "adult-videos", "camgirls", "escorts", "hentai", "porn", "porno", "xxx"],
    "drugs": ["pills", "cialis", "viagra"],
    "spam": ["spam", "link-farm", "payday-loan", "payday-loans", "replica-watches", "warez"],
    "advertising": ["ads", "adserver", "adservers", "adtrack", "doubleclick", "popunder"],
}
HASHES = 3
#: Size up to which a filter is sent to all tasks.
MOST_BYTES = 256 << 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower-case letters, and path; both empty without `://` or for a null url."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, capitals, small), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that could fit: the host and its parents, each with the path's beginnings of these lengths."""
    names = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull())
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))


def host_words(host: Column, longest: int) -> Column:
    """All runs of up to `longest` words of a host, joined by hyphens; dots and hyphens part words."""
    words = F.split(host, r"[.-]")
    run = lambda n: F.transform(words, lambda _, i: F.array_join(F.slice(words, i + 1, F.lit(n)), "-"))
    return F.array_distinct(F.concat(*map(run, range(1, longest + 1))))


def _bits(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(100 * level + i), key), F.lit(size)) for i in range(HASHES)]


class Level:
    """One Bloom filter: bits in 64-bit words, held as a constant of the plan."""

    def __init__(self, keys: DataFrame, count: int, level: int):
        self.level, self.size = level, 64 * max(1, math.ceil(count * 10 / 64))
        if self.size // 8 > MOST_BYTES:
            raise ValueError(f"{count} listed keys need a filter of {self.size // 8} bytes; {MOST_BYTES} are allowed")
        bits = keys.select(F.explode(F.array(*_bits(F.col("key"), level, self.size))).alias("bit"))
        words = [0] * (self.size // 64)
        for r in bits.groupBy(F.expr("bit div 64").alias("word")).agg(
                F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).collect():
            words[r.word] = r.bits
        self.words = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def has(self, key: Column) -> Column:
        found = F.lit(True)
        for bit in _bits(key, self.level, self.size):
            word = F.get(self.words, F.floor(bit / 64).cast("int"))
            found = found & (F.getbit(word, (bit % 64).cast("int")) == 1)
        return found


def bloom_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell exactly which keys of `universe` are in `listed`; both hold distinct keys in `key`."""
    inside, outside, levels = listed, universe.join(listed, "key", "left_anti"), []
    count = inside.count()
    while count:
        levels.append(Level(inside, count, len(levels)))
        wrong = stored(outside.where(levels[-1].has(F.col("key"))), "bloom-wrong")
        inside, outside, count = wrong, inside, wrong.count()
    return levels


def listed_by(levels: list[Level], key: Column) -> Column:
    """True if a key of the universe is listed: the first level that refuses it decides."""
    if not levels:
        return F.lit(False)
    verdict = F.when(~levels[0].has(key), False)
    for i, level in enumerate(levels[1:], 1):
        verdict = verdict.when(~level.has(key), i % 2 == 1)
    return verdict.otherwise(len(levels) % 2 == 1)


def judge_urls(pages: DataFrame, rules: DataFrame, unwanted: dict[str, list[str]] = UNWANTED) -> DataFrame:
    """Adds host, path, rule and verdict to every row with a `url`.

    `rules` has host, path and verdict (allow or block).  A rule fits its host and all subdomains if the
    url's path starts with the rule's; the longest wins, then the one with the longer host.  A url that
    no rule fits has a null rule; it is blocked if its host holds one of the `unwanted` runs of words, and
    allowed otherwise, a null one included.
    """
    spark = pages.sparkSession
    rules = stored(rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict"), "url-rules")
    lengths = sorted(r.n for r in rules.select("n").distinct().collect())
    listed = sorted({w for words in unwanted.values() for w in words})
    longest = max((w.count("-") + 1 for w in listed), default=1)
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = url_parts(F.col("url"))
    (keys,) = free_names(pages, "keys")
    split = pages.withColumns({"host": host, "path": path})
    candidates = {"rule": rule_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>"),
                  "word": host_words(F.col("host"), longest)}
    asked = split.select("host", "path").select(F.explode(F.create_map(*[x for k, c in candidates.items() for x in (F.lit(k), c)])).alias("kind", "keys"))
    universe = stored(asked.select("kind", F.explode("keys").alias("key")).distinct(), "url-keys")
    known = {kind: universe.where(F.col("kind") == kind).select("key") for kind in candidates}
    cascades = {v: bloom_cascade(rules.where(F.col("verdict") == v).select("key").distinct(), known["rule"]) for v in ("allow", "block")}
    words = bloom_cascade(spark.createDataFrame([(w,) for w in listed], "key string"), known["word"])

    def fitting(verdict: str) -> Column:
        found = F.filter(keys, lambda key: listed_by(cascades[verdict], key))
        return F.transform(found, lambda key: F.struct(
            F.length(key).alias("length"), F.instr(key, "/").alias("host_length"), key.alias("key"), F.lit(verdict).alias("verdict")))

    by_host = F.when(F.exists(candidates["word"], lambda key: listed_by(words, key)), "block").otherwise("allow")
    return (
        split.withColumn(keys, candidates["rule"]).withColumn(keys, F.array_max(F.concat(*map(fitting, cascades))))
        .withColumns({"rule": F.col(f"{keys}.key"), "verdict": F.coalesce(F.col(f"{keys}.verdict"), by_host)}).drop(keys))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))
