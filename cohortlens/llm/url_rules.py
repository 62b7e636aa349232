"""URL filtering by curated host rules and by association rules mined from labelled URLs.

A URL is a basket of tokens: the labels of its host, its path words, its file
ending and its query keys.  FP-growth finds token combinations that go along
with unwanted pages; of tokens that always occur together it sees one, and
tokens that suffice alone are not combined, so long paths stay cheap.  A combination becomes a rule when enough labelled URLs
have it and the lower bound of its confidence is high, and when no part of it
says the same already.  Rules are posted in an inverted index under one of
their tokens, and a URL is compared only with the rules posted under a token
it has.  Everything is Spark SQL and MLlib.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.joins import join_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UNWANTED = "label:unwanted"

#: Words that name trades whose pages training corpora leave out: gambling, adult content, medicine sales, advertising and spam.
UNWANTED_TRADES = """
    bet bets betting bingo casino gambling jackpot lottery poker roulette slots
    adult escort hentai nude porn sex xxx
    cialis pharmacy pills steroids viagra
    ads adserver adware popunder tracker
    phishing spam spyware warez
""".split()

#: A curated rule: host, path prefix, verdict.
HostRule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """What follows the first ://, up to a slash, question mark, hash or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL, each with the part it comes from; numbers are left out."""
    host, path = url_host(url), F.lower(url_path(url))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    kinds = [
        ("host", F.split(host, r"\.")),
        ("host", F.split(host, r"[.-]")),
        ("path", F.split(path, r"[/_.-]+")),
        ("ending", F.array(F.regexp_extract(path, r"\.([a-z0-9]+)$", 1))),
        ("query", F.transform(F.split(query, "&"), lambda pair: F.split_part(pair, F.lit("="), F.lit(1)))),
    ]
    return F.array_distinct(F.concat(*(_named(kind, words) for kind, words in kinds)))


def _named(kind: str, words: Column) -> Column:
    """The words that are not empty or numbers, with the part of the URL they come from."""
    return F.transform(F.filter(words, lambda w: w.rlike("[^0-9]")), lambda w: F.concat(F.lit(f"{kind}:"), w))


def curated_rule(url: Column, rules: Sequence[HostRule]) -> Column:
    """Struct (size, rule, verdict) of the longest curated rule that fits the URL, or null.

    A rule fits its host and all subdomains when the URL's path starts with
    the rule's path.
    """
    host, path = url_host(url), url_path(url)
    fitting = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix),
            F.struct(F.lit(len(name + prefix)).alias("size"), F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, prefix, verdict in rules
    ]
    return F.array_max(F.array(*fitting))


def names_unwanted_trade(url: Column) -> Column:
    """Whether a host or path word of the URL is one of UNWANTED_TRADES; false for null."""
    words = F.split(F.concat_ws("/", url_host(url), F.lower(url_path(url))), "[^a-z]+")
    return F.arrays_overlap(words, F.array(*[F.lit(w) for w in UNWANTED_TRADES]))


def least_confidence(unwanted: Column, urls: Column) -> Column:
    """Lower end of the 95 % (Wilson) interval for the share of unwanted URLs."""
    p, z2 = unwanted / urls, 1.96**2
    return (p + z2 / (2 * urls) - 1.96 * F.sqrt(p * (1 - p) / urls + z2 / (4 * urls * urls))) / (1 + z2 / urls)


def mining_baskets(labelled: DataFrame, min_urls: int, min_confidence: float) -> DataFrame:
    """items: the tokens of each labelled URL (url, unwanted) that can be part of a rule, and its label.

    Tokens with fewer than min_urls unwanted URLs are left out.  Tokens found
    in exactly the same URLs are stood for by one of them, the longest host
    label if there is any.  A token that makes a rule alone gets a basket of
    its own, since no combination with it can say more.
    """
    found = labelled.select("url", "unwanted", F.explode(url_tokens(F.col("url"))).alias("token"))
    same_urls = [F.sum(F.xxhash64("url", F.lit(i)).cast("decimal(20,0)")).alias(f"urls{i}") for i in range(2)]
    counts = found.groupBy("token").agg(F.count_if("unwanted").alias("bad"), F.count("*").alias("n"), *same_urls).where(F.col("bad") >= min_urls)
    token = F.col("token")
    chosen = counts.groupBy("bad", "n", "urls0", "urls1").agg(F.max(F.struct(token.startswith("host:"), F.length(token), token)).alias("best"))
    alone = least_confidence(F.col("bad"), F.col("n")) >= min_confidence
    items = join_small(found, chosen.select("best.token", alone.alias("alone")), "token")
    baskets = items.groupBy("url", "unwanted", F.when(F.col("alone"), token).alias("own")).agg(F.collect_list("token").alias("items"))
    return baskets.select(F.when(F.col("unwanted"), F.array_append("items", F.lit(UNWANTED))).otherwise(F.col("items")).alias("items"))


def mine_rules(
    labelled: DataFrame,
    url_col: str = "url",
    unwanted_col: str = "unwanted",
    min_urls: int = 20,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Token combinations that mark unwanted URLs: tokens, confidence, urls.

    A rule needs min_urls unwanted URLs with its tokens, however many URLs are
    labelled, and a confidence whose 95 % lower (Wilson) bound is at least
    min_confidence.  A repeated URL counts once, as unwanted if any of its
    labels says so.  URLs or labels that are null are left out; no labelled
    URL gives no rule.
    """
    url, unwanted = F.col(url_col), F.col(unwanted_col)
    known = labelled.where(url.isNotNull() & unwanted.isNotNull()).groupBy(url.alias("url")).agg(F.max(unwanted).alias("unwanted"))
    baskets = mining_baskets(known, min_urls, min_confidence).checkpoint()
    n = baskets.count()
    if not n:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, confidence double, urls long")
    support = min(1.0, (min_urls - 0.5) / n)  # rounded up to min_urls
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    urls = F.round(F.col("support") * n)
    sure = least_confidence(urls, urls / F.col("confidence")) >= min_confidence
    found = model.associationRules.where((F.col("consequent")[0] == UNWANTED) & (urls >= min_urls) & sure).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", urls.cast("long").alias("urls")
    )
    return without_narrower(found)


def without_narrower(rules: DataFrame) -> DataFrame:
    """Rules but for those that have all tokens of a shorter one, which fires wherever they do.

    Each rule looks up the combinations that lack one or more of its tokens
    by dropping single tokens of rules level by level, from short to long.
    """
    general = rules.select(F.col("tokens").alias("_part"))
    parts = rules.select("tokens", F.explode(_proper_parts(F.col("tokens"))).alias("_part"))
    narrower = parts.join(general, "_part", "left_semi").select("tokens").distinct()
    return rules.join(narrower, "tokens", "left_anti")


def _proper_parts(tokens: Column) -> Column:
    """All non-empty proper subsets of a sorted array of tokens, each sorted."""
    subsets = F.aggregate(
        tokens,
        F.array(F.array().cast("array<string>")),
        lambda made, t: F.concat(made, F.transform(made, lambda part: F.array_append(part, t))),
    )
    return F.filter(subsets, lambda part: (F.size(part) > 0) & (F.size(part) < F.size(tokens)))


def fired_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Distinct URLs that have all tokens of some mined rule, found by an inverted index over the rules."""
    index = rules.select(F.col("tokens")[0].alias("_posted"), F.col("tokens").alias("_needed"))
    looked_up = urls.select(url_col, url_tokens(F.col(url_col)).alias("_tokens")).select(
        url_col, "_tokens", F.explode("_tokens").alias("_posted")
    )
    hits = join_small(looked_up, index, "_posted")
    return hits.where(F.size(F.array_except("_needed", "_tokens")) == 0).select(url_col).distinct()


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[HostRule], url_col: str = "url"
) -> DataFrame:
    """pages with host, path, rule and verdict (allow or block).

    The longest fitting curated rule decides; where none fits, a URL is
    blocked if a rule mined from `labelled` (url, unwanted) fires, else
    allowed.  A URL that is null or has no :// has an empty host and path and
    is allowed.  Repeated rows are judged each, an empty table gives an empty
    table, and input columns named like a result are replaced.
    """
    mined = mine_rules(labelled)
    url = F.col(url_col)
    known = curated_rule(url, rules)
    open_urls = pages.where(url.isNotNull() & known.isNull()).select(url_col).distinct()
    fired = fired_urls(open_urls, mined, url_col).select(F.col(url_col).alias("_fired"))
    judged = pages.withColumns(
        {"host": url_host(url), "path": url_path(url), "rule": known["rule"], "verdict": known["verdict"]}
    )
    judged = join_small(judged.withColumn("_fired", url), fired.withColumn("_hit", F.lit(True)), "_fired", "left")
    verdict = F.coalesce("verdict", F.when(F.col("_hit"), F.lit("block")).otherwise(F.lit("allow")))
    return judged.withColumn("verdict", verdict).drop("_fired", "_hit")
