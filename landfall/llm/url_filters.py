"""URL filters: ordered host and path rules, then a list of unwanted sites.

The list is held as a cascade of Bloom filters. The first level encodes the
listed hosts; the second encodes those other hosts of the corpus that the first
level takes for listed; the third those listed hosts that the second takes for
unlisted; and so on until no host is mistaken. As the levels are built over
every host that the corpus has, the answer is exact for each of its urls, with
no join against the list: a url is tested by a few bit look-ups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.storage import Scratch
from landfall.operators.joins import join_checked

#: (verdict, host and path); a rule fits its host and all subdomains.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Names of advertising, adult, gambling, pharmacy and spam sites; one label of a host or a whole domain.
UNWANTED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")

BITS_PER_KEY = 10
HASHES = 4
#: Keys that one section of a level encodes, in 20 MB of bits. Longer lists take more sections.
SECTION_KEYS = 1 << 24

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a url; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def longest_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(said)).otherwise(verdict)
    return rule, verdict


def _places(key: Column, level: int, sections: int, words: int) -> tuple[Column, list[tuple[Column, Column]]]:
    """The section of a key in a level, and the word and bit of each of its hashes there."""
    hashes = [F.xxhash64(key, F.lit(level), F.lit(k)) for k in range(HASHES)]
    section = F.pmod(F.xxhash64(key, F.lit(level), F.lit(HASHES)), F.lit(sections)).cast("int")
    return section, [(F.pmod(F.shiftrightunsigned(h, 6), F.lit(words)).cast("int"), h.bitwiseAND(F.lit(63)).cast("int")) for h in hashes]


class BloomCascade:
    """Exact membership of keys in a list, for every key of a known universe.

    ``universe`` has one row per key: ``key`` and ``listed``. Keys outside the
    universe may be answered wrongly. Each level is a stored table with a row of
    bits per section, so that no row grows with the list.
    """

    def __init__(self, universe: DataFrame, section_keys: int = SECTION_KEYS) -> None:
        scratch = Scratch(universe.sparkSession, "bloom-cascade")
        self.levels: list[tuple[DataFrame, int, int]] = []
        encoded, others = universe.where("listed"), universe.where("not listed")
        while count := encoded.count():
            level, sections = len(self.levels), -(-count // section_keys)
            words = -(-count * BITS_PER_KEY // (64 * sections))
            self.levels.append((scratch.keep(self._bits(encoded, level, sections, words)), sections, words))
            encoded, others = scratch.keep(others.where(self._test(F.col("key"), level))), encoded

    @staticmethod
    def _bits(keys: DataFrame, level: int, sections: int, words: int) -> DataFrame:
        """``section`` and ``bits``: its 64-bit words, those without a bit included."""
        section, places = _places(F.col("key"), level, sections, words)
        each = F.explode(F.array(*(F.struct(w.alias("word"), b.alias("bit")) for w, b in places))).alias("p")
        used = keys.select(section.alias("section"), each).groupBy("section", F.col("p.word").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, p.bit)")).alias("bits"))
        every = keys.sparkSession.range(sections * words).select((F.col("id") / words).cast("int").alias("section"), (F.col("id") % words).cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
        filled = used.unionByName(every).groupBy("section", "word").agg(F.bit_or("bits").alias("bits"))
        return filled.groupBy("section").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("w")).select("section", F.col("w.bits").alias("bits"))

    def _test(self, key: Column, level: int) -> Column:
        table, sections, words = self.levels[level]
        section, places = _places(key, level, sections, words)
        answer = F.lit(False)
        for k in range(sections):
            # Spark reads equal subqueries once.
            bits = table.where(F.col("section") == k).select("bits").scalar()
            found = F.lit(True)
            for word, bit in places:
                found = found & (F.call_function("shiftright", F.get(bits, word), bit).bitwiseAND(F.lit(1)) == 1)
            answer = F.when(section == k, found).otherwise(answer)
        return answer

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(False)
        for level in reversed(range(len(self.levels))):
            answer = self._test(key, level) & ~answer
        return answer


def site_table(spark: SparkSession, sites: tuple = UNWANTED_SITES) -> DataFrame:
    """A short list of sites as a table with the column ``site``."""
    return spark.range(1).select(F.explode(F.array(*map(F.lit, sites)) if sites else F.array().cast("array<string>")).alias("site"))


def site_universe(hosts: DataFrame, sites: DataFrame) -> DataFrame:
    """Each distinct ``host`` as ``key``, and whether a ``site`` of the list is one of its labels or domains."""
    keys = hosts.select(F.col("host").alias("key")).distinct()
    labels = F.split("key", r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    names = keys.select("key", F.explode(F.array_distinct(F.concat(labels, domains))).alias("site"))
    found = join_checked(names, sites.select("site").where("site != ''").distinct(), "site", "left_semi").select("key").distinct()
    return keys.join(found.withColumn("_found", F.lit(True)), "key", "left").select("key", F.col("_found").isNotNull().alias("listed"))


def filter_urls(pages: DataFrame, rules: tuple = RULES, sites: DataFrame | None = None) -> DataFrame:
    """Judge every url of ``pages`` (``page_id``, ``url``).

    ``sites`` lists unwanted sites, of any number, in its column ``site``: labels of a
    host, like ``spam-farm``, or whole domains in lower case. Null and empty ones are
    ignored. Without it the short list of this module is used.

    Returns a row per row: ``page_id``, ``url``, ``host``, ``path``, ``rule`` (the longest
    that fits, or null), ``listed`` (whether the host belongs to a listed site)
    and ``verdict``: the rule's, else ``block`` for listed hosts and ``allow``
    for others. A null url, or one without ``://``, has an empty host and path
    and is allowed. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    cut = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    listed = site_table(pages.sparkSession) if sites is None else sites
    cascade = BloomCascade(Scratch(pages.sparkSession, "url-filter").keep(site_universe(cut, listed)))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = cut.withColumns({"rule": rule, "said": verdict, "listed": cascade.contains(F.col("host"))})
    return judged.withColumn("verdict", F.coalesce("said", F.when(F.col("listed"), "block").otherwise("allow"))).drop("said")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every url of the pages table."""
    return filter_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
