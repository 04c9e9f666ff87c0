"""Find licence statements in texts with ordered signature rules.

A text is read as lower-case words with one space between them. Each rule is a
regular expression over such words; it is only tried on texts that hold its keyword.
There is a rule for each licence of ``LICENCES`` in each of ``FORMS``: as a tag, in a
sentence that grants it, or named alone. Detections may overlap. One that lies within
another is suppressed, and of equal ones the earlier rule stands.

``PHRASES`` are rules too, but are never suppressed: a text that holds one always gets
its label. Null texts count as empty. Equal texts have equal detections, which are worked out
together; every row of the table gets a result, rows without ``doc_id`` and repeated
ones too. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutascreen.llm.staging import stored

#: Phrases whose labels always stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, keyword (how a word or several begin that every match holds) and name. In names, "license" stands for both spellings.
LICENCES = [
    ("agpl-3.0", "affero", "(?:gnu )?affero (?:general )?public license(?: (?:version |v ?)?3(?: 0)?)?(?: or later| only)?"),
    ("agpl-3.0", "agpl", "agpl(?: ?v?3(?: 0)?)?(?: or later| only)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license (?:version |v ?)?2 1(?: or later| only)?"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license (?:version |v ?)?3(?: 0)?(?: or later| only)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"),
    ("lgpl-2.0", "library general", "(?:gnu )?library general public license(?: (?:version |v ?)?2(?: 0)?)?"),
    ("lgpl-2.1", "lgpl", "lgpl ?v?2 1(?: or later| only)?"),
    ("lgpl-3.0", "lgpl", "lgpl ?v?3(?: 0)?(?: or later| only)?"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl-1.0", "general public", "(?:gnu )?general public license (?:version |v ?)?1(?: 0)?(?: or later| only)?"),
    ("gpl-2.0", "general public", "(?:gnu )?general public license (?:version |v ?)?2(?: 0)?(?: or later| only)?"),
    ("gpl-3.0", "general public", "(?:gnu )?general public license (?:version |v ?)?3(?: 0)?(?: or later| only)?"),
    ("gpl", "general public", "(?:gnu )?general public license"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?v?2(?: 0)?(?: or later| only)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?v?3(?: 0)?(?: or later| only)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation license(?: (?:version |v ?)?1 [123])?"),
    ("gfdl", "gfdl", "gfdl(?: 1 [123])?"),
    ("apache-1.1", "apache", "apache (?:software )?license (?:version |v ?)?1 1"),
    ("apache-2.0", "apache", "apache (?:software )?license (?:version |v ?)?2(?: 0)?"),
    ("apache-2.0", "apache", "apache 2(?: 0)?(?: license)?"),
    ("apache", "apache", "apache (?:software )?license"),
    ("mit", "mit licen", "mit license"),
    ("mit", "expat", "expat license"),
    ("mit", "x11", "x11 license"),
    ("mit-0", "mit no", "mit no attribution(?: license)?"),
    ("bsd-0", "0bsd", "0bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause(?: license)?"),
    ("bsd-2-clause", "simplified bsd", "simplified bsd license"),
    ("bsd-2-clause", "freebsd", "freebsd license"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause(?: license)?"),
    ("bsd-3-clause", "new bsd", "new bsd license"),
    ("bsd-3-clause", "modified bsd", "modified bsd license"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause(?: license)?"),
    ("bsd-4-clause", "original bsd", "original bsd license"),
    ("bsd", "bsd", "bsd(?: style)? license"),
    ("isc", "isc", "isc license"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("libpng", "libpng", "libpng license"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? license"),
    ("python-2.0", "python", "python(?: software foundation)? license(?: (?:version |v ?)?2(?: 0)?)?"),
    ("ruby", "ruby", "ruby license"),
    ("php-3.01", "php", "php license(?: (?:version |v ?)?3(?: 0?1)?)?"),
    ("perl-artistic", "artistic", "artistic license(?: (?:version |v ?)?[12](?: 0)?)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("openssl", "openssl", "openssl license"),
    ("curl", "curl", "curl license"),
    ("vim", "vim", "vim license"),
    ("w3c", "w3c", "w3c(?: software(?: notice and)?)? license"),
    ("unicode", "unicode", "unicode(?: terms of use|(?: data files and software)? license)"),
    ("boost-1.0", "boost", "boost(?: software)? license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("boost-1.0", "bsl 1", "bsl 1 0"),
    ("mpl-1.1", "mozilla", "mozilla public license (?:version |v ?)?1 [01]"),
    ("mpl-2.0", "mozilla", "mozilla public license (?:version |v ?)?2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public license"),
    ("mpl-2.0", "mpl", "mpl ?v?2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license (?:version |v ?)?1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license (?:version |v ?)?2(?: 0)?"),
    ("epl", "eclipse", "eclipse public license"),
    ("edl-1.0", "eclipse", "eclipse distribution license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("eupl", "european union", "european union public license(?: (?:version |v ?)?1 [012])?"),
    ("eupl", "eupl", "eupl(?: ?v?1 [012])?"),
    ("cddl", "common development", "common development and distribution license(?: (?:version |v ?)?1 [01])?"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("cpl-1.0", "common public", "common public license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("osl-3.0", "open software", "open software license(?: (?:version |v ?)?3(?: 0)?)?"),
    ("afl-3.0", "academic free", "academic free license(?: (?:version |v ?)?3(?: 0)?)?"),
    ("upl-1.0", "universal permissive", "universal permissive license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("ofl-1.1", "open font", "(?:sil )?open font license(?: (?:version |v ?)?1 1)?"),
    ("odbl-1.0", "open database", "open database license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("odbl-1.0", "odbl", "odbl(?: 1 0)?"),
    ("odc-by-1.0", "open data", "open data commons attribution license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("pddl-1.0", "public domain", "public domain dedication and license"),
    ("ogl-uk", "open government", "open government license(?: (?:version |v ?)?[123](?: 0)?)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("bsl-1.1", "business source", "business source license(?: (?:version |v ?)?1 1)?"),
    ("sspl-1.0", "server side", "server side public license(?: (?:version |v ?)?1(?: 0)?)?"),
    ("elastic-2.0", "elastic", "elastic license(?: (?:version |v ?)?2(?: 0)?)?"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m| [sm]{1,2})?(?: license)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative commons", "creative commons zero(?: (?:version |v ?)?1(?: 0)?)?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1234] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1234] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1234] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1234] [05])?"),
    ("cc-by", "cc by", "cc by(?: [1234] [05])?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike(?: [1234] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1234] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s(?: [1234] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1234] [05])?(?: international| unported)?(?: license)?"),
    ("all-rights-reserved", "all rights", "all rights reserved"),
    ("proprietary", "proprietary", "proprietary and confidential"),
]

#: How a licence may be stated, in order of priority, and how sure the statement is.
FORMS = [
    ("spdx license identifier {}", 0.99),
    ("(?:licensed|released|distributed|published|available|provided|covered|governed) (?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{}", 0.95),
    ("license(?: is)? (?:the )?{}", 0.8),
    ("{}", 0.6),
]
PHRASE_SCORE = 0.5
_OPEN, _CLOSE = "\x01", "\x02"


def signature_rules() -> list[tuple[str, str, str, float, bool]]:
    """Label, keyword, expression, score and whether it is one of ``PHRASES``, in order of priority."""
    rules = [
        (label, keyword, form.format(f"(?:{name})").replace("license", "licen[cs]e"), score, False)
        for form, score in FORMS for label, keyword, name in LICENCES
    ]
    return rules + [(label, phrase, phrase, PHRASE_SCORE, True) for phrase, label in PHRASES.items()]


def _rules() -> Column:
    """The rules by keyword, as one constant array."""
    by_keyword = defaultdict(list)
    for k, (label, keyword, expression, score, phrase) in enumerate(signature_rules()):
        rule = {"rule": k, "label": label, "expression": f"(?<= )(?:{expression})(?= )", "score": score, "phrase": phrase}
        by_keyword[f" {keyword}"].append(rule)
    kind = "array<struct<keyword: string, rules: array<struct<rule: int, label: string, expression: string, score: double, phrase: boolean>>>>"
    return F.from_json(F.lit(json.dumps([{"keyword": k, "rules": rules} for k, rules in by_keyword.items()])), kind)


def _any_keyword() -> str:
    """An expression for all keywords, which branches by their first letter."""
    keywords = sorted({keyword for _, keyword, *_ in signature_rules()})
    branches = [f"{letter}(?:{'|'.join(k[1:] for k in same)})" for letter, same in groupby(keywords, lambda k: k[0])]
    return f" (?:{'|'.join(branches)})"


def read_words(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and, where a keyword occurs, the ``words`` and their ``text_key``; stored."""
    # Lower-casing letters beyond A to Z as well changes no word's bounds and no match.
    text = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    words = documents.select("doc_id", text.alias("words"))
    spaces = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit("")))
    found = F.concat(F.lit(" "), "words").rlike(_any_keyword())
    return stored(
        words.select(
            "doc_id", F.when(F.col("words") == "", 0).otherwise(spaces + 1).cast("long").alias("n_words"),
            F.when(found, F.concat(F.lit(" "), "words", F.lit(" "))).alias("words"), F.when(found, F.md5("words")).alias("text_key"),
        ),
        "licence-words",
    )


def detections(texts: DataFrame) -> DataFrame:
    """All matches in ``texts`` (``text_key``, ``words``): label, score, first and last word, and whether each is suppressed."""
    held = F.filter(_rules(), lambda group: F.contains("words", group["keyword"]))
    tried = texts.select("text_key", "words", F.inline(F.flatten(F.transform(held, lambda group: group["rules"]))))
    marked = tried.withColumn("words", F.regexp_replace("words", F.col("expression"), F.lit(f"{_OPEN}$0{_CLOSE}")))
    marked = marked.where(F.contains("words", F.lit(_OPEN))).withColumn("words", F.split(F.trim("words"), " "))

    def places(marks) -> Column:
        return F.filter(F.transform("words", lambda word, at: F.when(marks(word), at)), lambda at: at.isNotNull())

    spans = F.arrays_zip(places(lambda w: w.startswith(_OPEN)).alias("first"), places(lambda w: w.endswith(_CLOSE)).alias("last"))
    found = marked.select("text_key", "rule", "label", "score", "phrase", F.inline(spans)).toDF(
        "text_key", "rule", "label", "score", "phrase", "first", "last"
    ).distinct()
    earlier = Window.partitionBy("text_key").orderBy("first", F.desc("last"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("suppressed", F.coalesce(F.max("last").over(earlier) >= F.col("last"), F.lit(False)))


def scan(documents: DataFrame) -> DataFrame:
    """Licences of every document: counts and places of ``PHRASES``, their labels, all labels, and how sure the surest one is."""
    read = read_words(documents)
    found = detections(read.where("text_key IS NOT NULL"))
    phrase, stands = F.col("phrase"), F.col("phrase") | ~F.col("suppressed")

    def labels(kept: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")

    by_text = found.groupBy("text_key").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first"))).cast("long").alias("last_word"),
        labels(phrase).alias("base_labels"), labels(stands).alias("labels"), F.max(F.when(stands, F.col("score"))).alias("score"),
    )
    some = read.where("text_key IS NOT NULL").select("doc_id", "n_words", "text_key").join(by_text, "text_key", "left").drop("text_key")
    none = read.where("text_key IS NULL").select("doc_id", "n_words")
    return some.unionByName(none, allowMissingColumns=True).na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the ``documents`` table."""
    return scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
