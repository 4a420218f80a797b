"""URL filtering by rules and by gradient-boosted trees on lexical features.

Rules decide the addresses they fit.  Those decisions are also the labels from
which boosted trees learn to judge the rest by how an address is written.
Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import staged

ALLOW, BLOCK = "allow", "block"
Rule = tuple[str, str, str]  # host, path and verdict

_SHAPE = ["url_length", "path_length", "host_length", "host_depth", "path_depth", "digit_ratio", "entropy",
          "parameters", "hyphens", "secure"]
_SUFFIX = ["suffix_urls", "suffix_blocked", "site_urls"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A to Z in lower case) and the path (from there up to ``?``, ``#`` or the
    end).  Both are empty for NULL and for addresses without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(known, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(known, parts, 2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest of ``rules`` that fits, as a struct of its ``rule`` text and
    ``verdict``, or NULL.

    A rule fits its host and all subdomains, if the path starts with the
    rule's.  Of equally long rules the one with the longer host counts.  The
    rules become one CASE expression, so a list should stay below some hundred.
    """
    longest = sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0]), r))
    found = None
    for name, start, verdict in longest:
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        value = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how an address is written."""
    length = F.length(url)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    characters = F.filter(F.split(url, ""), lambda c: c != "")
    counts = F.transform(F.array_distinct(characters), lambda c: length - F.length(F.replace(url, c, F.lit(""))))
    return {
        "url_length": length, "path_length": F.length(path), "host_length": F.length(host),
        "host_depth": F.size(F.split(host, r"\.")), "path_depth": F.size(F.split(path, "/")),
        "digit_ratio": F.length(F.regexp_replace(url, r"[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "entropy": F.aggregate(counts, F.lit(0.0), lambda total, n: total - n / length * F.log2(n / length)),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        "hyphens": length - F.length(F.replace(url, F.lit("-"), F.lit(""))),
        "secure": F.lower(url).startswith("https:").cast("int"),
    }


def _site_statistics(addresses: DataFrame) -> DataFrame:
    """Per site (the last two labels of a host) and per suffix (the last label),
    the number of distinct addresses; and the share that rules block of those
    they decide on the suffix's other sites, starting from one of each verdict.
    A site's own verdicts are what the trees must tell, so they are left out."""
    sums = [F.sum("urls").alias("urls"), F.sum("decided").alias("decided"), F.sum("blocked").alias("blocked")]
    sites = (addresses.select("site", F.lit(1).alias("urls"), F.col("fit").isNotNull().cast("int").alias("decided"),
                              F.coalesce(F.col("fit.verdict") == BLOCK, F.lit(False)).cast("int").alias("blocked"))
             .groupBy("site").agg(*sums).withColumn("suffix", F.substring_index("site", ".", -1)))
    suffixes = sites.groupBy("suffix").agg(*sums).alias("all")
    others = lambda c: F.col(f"all.{c}") - F.col(f"own.{c}")
    return sites.alias("own").join(suffixes, "suffix").select(
        "site", F.col("all.urls").alias("suffix_urls"), ((others("blocked") + 1) / (others("decided") + 2)).alias("suffix_blocked"),
        F.col("own.urls").alias("site_urls"))


def judge(pages: DataFrame, rules: list[Rule], sample_rows: int = 20_000, trees: int = 10, depth: int = 4,
          seed: int = 11) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row of
    ``pages`` (``page_id``, ``url``); other columns are not read.

    ``rule`` is the longest of ``rules`` (host, path, verdict) that fits, with
    its verdict.  Where none fits, ``rule`` is NULL and boosted trees decide,
    fitted on at most ``sample_rows`` distinct addresses that rules decided, picked
    by hash, half of them for each verdict.  If those all have one verdict, it holds for every row; without any,
    every row is allowed.  Repeated rows give repeated results.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(url)
    rows = (pages.select("page_id", url.alias("url")).withColumns({"host": host, "path": path})
            .withColumns({"fit": fitting_rule(F.col("host"), F.col("path"), rules),
                          "site": F.substring_index("host", ".", -2)}))
    # However often an address occurs, it counts once for what the trees learn.
    addresses = rows.select("url", "host", "path", "fit", "site").dropDuplicates(["url"])
    sites = staged(_site_statistics(addresses), "site-statistics")
    shape = _lexical(F.col("url"), F.col("host"), F.col("path"))

    def describe(some: DataFrame) -> DataFrame:
        return (some.join(sites, "site", "left")
                .withColumns({name: shape[name].cast("double") for name in _SHAPE}).na.fill(0.0, _SHAPE + _SUFFIX))

    features = VectorAssembler(inputCols=_SHAPE + _SUFFIX, outputCol="features")
    of_verdict = [addresses.filter(F.col("fit.verdict") == v).orderBy(F.xxhash64("url"), "url").limit(sample_rows // 2) for v in (ALLOW, BLOCK)]
    decided = describe(of_verdict[0].union(of_verdict[1])).select(
        (F.col("fit.verdict") == BLOCK).cast("double").alias("label"), *_SHAPE, *_SUFFIX)
    decided = staged(decided, "decided-urls")
    labels = {r.label for r in decided.select("label").distinct().collect()}
    if len(labels) == 2:
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed).fit(features.transform(decided))
        judged = model.transform(features.transform(describe(rows)))
    else:
        judged = rows.withColumn("prediction", F.lit(labels.pop() if labels else 0.0))
    guess = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                         F.coalesce("fit.verdict", guess).alias("verdict"))
