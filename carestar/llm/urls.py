"""URL filters: rules indexed by their rarest literal token.

A rule is a site with a path, such as ``example.com/en/``, or a pattern for any place of a URL, in
which ``*`` stands for any text and ``^`` for one character other than a letter or digit, or an end.
A URL that a rule fits has all tokens of that rule: runs of letters and digits that end where the
rule says so. So each rule is filed under the one of its tokens that the fewest URLs have. The tokens
of a URL fetch its candidate rules, and only their regular expressions run.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ADDED = ["host", "path", "rule", "pattern", "verdict"]
_BUCKETS = "array<array<struct<rank: int, name: string, site: boolean, verdict: string, token: string, regex: string>>>"


class Rule(NamedTuple):
    """A site with a path, or a pattern; ``verdict`` is allow or block."""

    text: str
    verdict: str
    site: bool = False

    @property
    def regex(self) -> str:
        """Regular expression for what follows ``://`` in a URL, with the host in lower case."""
        if self.site:
            host, slash, path = self.text.partition("/")
            return r"^(?:[^/?#]*\.)?" + re.escape(host.lower() + slash + path)
        wild = {"*": ".*", "^": "(?:[^0-9A-Za-z]|^|$)"}
        return "(?is)" + "".join(wild.get(c) or re.escape(c) for c in self.text)

    @property
    def tokens(self) -> list[str]:
        """Runs of letters and digits that are whole tokens of every URL that the rule fits."""
        text = ("^" if self.site else "*") + self.text.lower() + "*"
        return re.findall("(?<=[^0-9a-z*])[0-9a-z]+(?=[^0-9a-z*])", text)

    @property
    def rank(self) -> int:
        """The rule with the highest rank decides: the longest site, else a pattern that allows."""
        return 2 + len(self.text) if self.site else int(self.verdict == "allow")


# Kinds of sites that are left out of a text corpus: betting, adult content, drug sales, spam, advertising.
UNWANTED = [Rule(f"^{word}^", "block") for word in [
    "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "doubleclick", "pills", "poker", "porn", "spam", "tracking", "viagra", "xxx"]]


def _spark_hash(token: str) -> int:
    """The number that Spark's xxhash64 gives."""
    key = xxhash.xxh64_intdigest(token, 42)
    return key - (1 << 64) if key >> 63 else key


def _filed(rules: Sequence[Rule], urls: dict[str, int]) -> Column:
    """The rules under their rarest token, in as many hash buckets as there are rules.

    ``urls`` has the number of URLs for each token. Rules without a token are filed under an empty one.
    """
    buckets: list[list] = [[] for _ in rules] or [[]]
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (urls.get(t, 0), t), default="")
        row = {"rank": rule.rank, "name": rule.text, "site": rule.site, "verdict": rule.verdict, "token": token, "regex": rule.regex}
        buckets[_spark_hash(token) % len(buckets)].append(row)
    return F.from_json(F.lit(json.dumps(buckets)), _BUCKETS)


def _count_urls(parts: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """How many URLs have each token of the rules."""
    known = json.dumps(sorted({t for rule in rules for t in rule.tokens}))
    wanted = parts.sparkSession.range(1).select(F.explode(F.from_json(F.lit(known), "array<string>")).alias("token"))
    found = parts.select(F.explode("url_tokens").alias("token")).join(F.broadcast(wanted), "token")
    return dict(found.groupBy("token").count().collect())


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with what its URLs say: (host, path, rule, pattern, verdict).

    ``host`` is what follows the first ``://``, in lower case, and ``path`` what follows that, both up to the next
    part of the URL; a null URL or one without ``://`` has neither. Of the sites that fit, the longest
    decides and is the ``rule``; a site holds for its subdomains too. If there is none, a ``pattern``
    decides, one that allows before one that blocks. What nothing fits is allowed. Each row is judged on its own,
    so repeated rows stay. Input columns with the names of the new ones are replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in ADDED]
    rest = F.coalesce(F.regexp_extract(pages[url], "(?s)^.*?://(.*)$", 1), F.lit(""))
    parts = pages.select(F.struct(*[pages[c] for c in kept]).alias("page"), rest.alias("rest"))
    parts = parts.withColumn("host", F.translate(F.regexp_extract("rest", "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    parts = parts.withColumn("rest", F.expr("substr(rest, length(host) + 1)")).withColumn("path", F.regexp_extract("rest", "^[^?#]*", 0))
    tokens = F.split(F.lower(F.concat("host", "rest")), "[^0-9a-z]+")
    parts = parts.withColumn("url_tokens", F.array_distinct(F.concat(tokens, F.array(F.lit("")))))
    filed, count, after = _filed(rules, _count_urls(parts, rules)), max(len(rules), 1), F.concat("host", "rest")

    def candidates(token: Column) -> Column:
        return F.filter(F.get(filed, F.pmod(F.xxhash64(token), F.lit(count)).cast("int")), lambda r: r["token"] == token)

    fits = F.filter(F.flatten(F.transform("url_tokens", candidates)), lambda r: F.rlike(after, r["regex"]))
    found = parts.withColumn("best", F.array_max(fits))
    return found.select(
        "page.*", "host", "path",
        F.when(F.col("best.site"), F.col("best.name")).alias("rule"),
        F.when(~F.col("best.site"), F.col("best.name")).alias("pattern"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages may enter the corpus, judged by their URLs alone."""
    sites = [Rule("com/", "allow", True), Rule("example.com/en/", "block", True), Rule("www.example.com/en/", "allow", True),
             Rule("net/es/", "block", True), Rule("net/fr/", "block", True)]
    return judge(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url"), sites + UNWANTED).drop("url")
