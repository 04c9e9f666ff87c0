"""Allow or block URLs by rules and, where none fits, by two character models.

The URLs that rules decide are the examples. One variable-order Markov model is
counted from the allowed ones and one from the blocked ones: the probability of
a character is interpolated (Witten-Bell) from contexts of 0 to ``ORDER``
characters. A URL's score is the mean difference of log-probabilities per
character; the cut lies half-way between the mean scores of both kinds of
examples.

Digits count as one character and each distinct form is scored once. Null URLs
and those without ``://`` have an empty host and path. If the examples are all of
one kind, or there are none, the other URLs are allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutascreen.llm.staging import stored

#: Verdict by host and beginning of the path; the longest rule that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Longest context in characters, and the characters that may follow one.
ORDER, ALPHABET = 4, 100
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.regexp_extract(url, _URL, 2)


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule for a host or a domain above it, and a beginning of the path; else null."""
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")

    longest = sorted(rules, key=len, reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest], F.lit(None).cast("string"))


def _grams(forms: DataFrame) -> DataFrame:
    """Each character of each form with every context: ``at``, ``gram`` (context and character) and its ``order``."""
    padded = F.concat(F.lit("\x02" * ORDER), "form", F.lit("\x03"))
    return (
        forms.withColumn("padded", padded).withColumn("at", F.explode(F.sequence(F.lit(1), F.length("form") + 1)))
        .withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(ORDER))))
        .withColumn("gram", F.expr(f"substring(padded, at + {ORDER} - order, order + 1)")).drop("padded")
    )


def markov_models(examples: DataFrame) -> DataFrame:
    """``order``, ``gram`` and ``difference``: log-probability when allowed less that when blocked.

    ``examples`` has each distinct ``form`` and how often it was allowed (``a``) and blocked (``b``).
    """
    counts = stored(_grams(examples).groupBy("order", "gram").agg(F.sum("a").alias("a"), F.sum("b").alias("b")), "url-grams")
    context = F.expr("substring(gram, 1, order)").alias("context")
    totals = counts.groupBy("order", context).agg(
        *[f for k in "ab" for f in (F.sum(k).alias(f"all_{k}"), F.count_if(F.col(k) > 0).alias(f"kinds_{k}"))]
    )
    joined = counts.withColumn("context", context).join(totals, ["order", "context"])
    levels: list[DataFrame] = []
    for order in range(ORDER + 1):
        level = joined.where(F.col("order") == order)
        if levels:
            shorter = levels[-1].select(F.col("gram").alias("shorter"), F.col("p_a").alias("q_a"), F.col("p_b").alias("q_b"))
            level = level.withColumn("shorter", F.expr("substring(gram, 2)")).join(shorter, "shorter")
        else:
            level = level.withColumns({"q_a": F.lit(1 / ALPHABET), "q_b": F.lit(1 / ALPHABET)})
        smooth = lambda k: F.when(F.col(f"all_{k}") == 0, F.col(f"q_{k}")).otherwise(
            (F.col(k) + F.col(f"kinds_{k}") * F.col(f"q_{k}")) / (F.col(f"all_{k}") + F.col(f"kinds_{k}"))
        )
        levels.append(stored(level.select("order", "gram", smooth("a").alias("p_a"), smooth("b").alias("p_b")), "url-model"))
    models = reduce(DataFrame.unionByName, levels)
    return models.select("order", "gram", (F.log("p_a") - F.log("p_b")).alias("difference"))


def judge(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` of every page."""
    host, path = host_and_path(F.col("url"))
    form = F.regexp_replace(F.concat("host", "path"), "[0-9]", "0")
    split = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else F.lit(None).cast("map<string,string>")
    split = split.withColumns({"form": form, "ruled": verdicts[F.col("rule")]})
    forms = stored(
        split.groupBy("form").agg(F.count_if(F.col("ruled") == "allow").alias("a"), F.count_if(F.col("ruled") == "block").alias("b")),
        "url-forms",
    )
    models = markov_models(forms.where("a + b > 0"))
    # The longest context that the examples hold gives each character's difference.
    known = _grams(forms.select("form")).join(models, ["order", "gram"])
    longest = known.groupBy("form", "at").agg(F.max_by("difference", "order").alias("difference"))
    scores = longest.groupBy("form").agg((F.sum("difference") / (F.length("form") + 1)).alias("score"))
    scores = stored(forms.join(scores, "form", "left").withColumn("score", F.coalesce("score", F.lit(0.0))), "url-scores")
    mean = lambda k: F.sum(F.col("score") * F.col(k)) / F.nullif(F.sum(k), F.lit(0))
    cut = scores.agg(((mean("a") + mean("b")) / 2).alias("cut")).first()["cut"]
    model = F.lit("allow") if cut is None else F.when(F.col("score") >= cut, "allow").otherwise("block")
    return split.join(scores.select("form", "score"), "form").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", model).alias("verdict"), "score"
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of the ``pages`` table."""
    return judge(spark.read.parquet(f"{tables_dir}/pages.parquet"))
