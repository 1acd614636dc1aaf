"""URL filtering by association rules.

Frequent token combinations of labelled URLs are mined with FP-growth; those that imply a bad
page with enough support and confidence become rules.  Rules are matched through an inverted
index: each is filed under its rarest token, and only URLs with that token are compared.
Fixed rules for hosts and paths take precedence.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.session import stage

Rules = tuple[tuple[str, str], ...]      # (host and beginning of a path, "allow" or "block")
BAD = "=bad"        # can't be a token, as tokens are letters and digits

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty where the URL is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    part = lambda group: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def fixed_rule(host: Column, path: Column, rules: Rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule fits its host and all hosts below it, where the path begins with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def tokens(url: Column) -> Column:
    """Distinct tokens of a URL: its runs of ASCII letters and digits, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(url, F.lit(""))), F.lit("([a-z0-9]+)"), 1))


def mine_rules(labelled: DataFrame, least_urls: int = 10, confidence: float = 0.8) -> DataFrame:
    """Rules (``tokens``, ``key``, ``confidence``) from URLs with a boolean ``bad``.

    A combination needs ``least_urls`` bad URLs, however many there are in all.  A token that implies a
    bad page alone is a rule, and no longer ones with it are mined, as they could only block the same
    URLs; neither are tokens of too few bad URLs.  Of the rest, tokens that occur in exactly the same
    URLs are mined as one, as each of their combinations says the same.  So URLs that share many tokens
    don't give a combination for each subset of them.

    ``tokens`` lists such sets, and a URL fits that has a token of each.  There is a row for every
    token of the rarest set, as ``key``.
    """
    urls = labelled.where("url is not null and bad is not null").select(F.monotonically_increasing_id().alias("row"), "url", "bad")
    single = urls.select("row", "bad", F.explode(tokens(F.col("url"))).alias("token"))
    counts = stage(single.groupBy("token").agg(F.count("row").alias("n"), F.count_if("bad").alias("n_bad"),
                                               F.sum(F.xxhash64("row").cast("decimal(20,0)")).alias("rows"))
                   .where(F.col("n_bad") >= least_urls).withColumn("confidence", F.col("n_bad") / F.col("n")), "url-tokens")
    alone = counts.where(F.col("confidence") >= confidence).select(F.array(F.array("token")).alias("tokens"), F.col("token").alias("key"), "confidence")
    sets = stage(counts.where(F.col("confidence") < confidence).groupBy("n", "rows").agg(F.collect_list("token").alias("same"))
                 .select("n", "same", F.array_min("same").alias("token")), "url-token-sets")
    label = F.when(F.max("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    baskets = stage(single.join(sets.select("token"), "token", "left_semi").groupBy("row").agg(
        F.concat(F.collect_list("token"), label).alias("items")).select("items"), "url-baskets")
    # Half a URL less, as the share is multiplied by the number of baskets and rounded up.
    support = min(1.0, (least_urls - 0.5) / max(1, baskets.count()))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    bad = F.max(F.when(F.array_contains("items", BAD), F.col("freq")))
    rules = (found.groupBy(F.array_sort(F.array_remove("items", BAD)).alias("rule")).agg((bad / F.max("freq")).alias("confidence"))
             .where((F.col("confidence") >= confidence) & (F.size("rule") > 0)))
    return alone.unionByName(rules.withColumn("token", F.explode("rule")).join(sets, "token").groupBy("rule", "confidence")
                             .agg(F.collect_list("same").alias("tokens"), F.min(F.struct("n", "same"))["same"].alias("rarest"))
                             .select("tokens", F.explode("rarest").alias("key"), "confidence"))


def judged(pages: DataFrame, labelled: DataFrame, rules: Rules = (), **mining) -> DataFrame:
    """The verdict on every page's URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  One row per input row:
    ``page_id``, ``host``, ``path``, ``rule`` (the fixed rule, or null), ``verdict`` (``allow`` or
    ``block``) and ``confidence`` (of the surest mined rule that fits, or null).  A page that no
    fixed rule fits is blocked when a mined one does.  Null and malformed URLs have an empty host
    and path and are allowed.
    """
    mined = mine_rules(labelled, **mining)
    urls = pages.where("url is not null").select("url").distinct().withColumn("own", tokens(F.col("url")))
    hits = (urls.withColumn("key", F.explode("own")).join(mined, "key")
            .where(F.forall("tokens", lambda same: F.arrays_overlap(same, F.col("own")))).groupBy("url").agg(F.max("confidence").alias("confidence")))
    host, path = host_and_path(F.col("url"))
    rule, verdict = fixed_rule(F.col("host"), F.col("path"), rules)
    found = pages.select("page_id", "url").join(hits, "url", "left").withColumn("host", host).withColumn("path", path)
    return found.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(
        verdict, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"), "confidence")
