"""Quality rules: a table of thresholds compiled into one native projection.

Each rule bounds one measure of a text: length, symbols, stop words, letters
or repeated lines, mostly as a ratio to the number of words.  The measures and
the verdict are plain column expressions, so a rule table of any size costs one
scan and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.tables import WORD_SPACE, documents

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on with as be by this are at from a an "
    "der die und den von zu das mit sich des für auf ist im nicht dem ein eine als "
    "de la le et les un du une que est pour dans qui au par sur pas avec en "
    "el y los se del las por una con no su es para al lo"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text if ``low <= measure <= high``; an open side is None."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Texts must pass all rules.  The first two are the base rules.
BASE_RULES = (
    Rule("n_words", low=50),
    Rule("repeat_word_ratio", high=0.5),
)
RULES = (
    Rule("mean_word_chars", low=2.5, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.04),
    Rule("letter_word_ratio", low=0.7),
    Rule("dup_line_ratio", high=0.5),
)


def _repeat_words(words: str) -> tuple[Column, Column, Column]:
    """Three steps that count the words inside repeated three-word windows.

    Windows are hashed and sorted with their positions, so equal ones become
    neighbours; each repeated window adds the words its predecessor did not
    already cover.  The work is n log n in the number of words.
    """
    w = F.col(words)
    hashes = F.when(F.size(w) < 3, F.array().cast("array<struct<h:bigint,i:int>>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))
    s = F.col("_windows")
    repeated = F.sort_array(F.transform(
        F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])),
        lambda x: x["i"]))
    r = F.col("_repeated")
    covered = F.aggregate(
        F.transform(r, lambda i, j: F.coalesce(F.least(F.lit(3), i - F.get(r, j - 1)), F.lit(3))),
        F.lit(0).cast("bigint"), lambda a, x: a + x)
    return F.sort_array(hashes), repeated, covered


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of a text as columns; a null text has no words.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_stop_words``, ``n_letter_words`` and ``n_lines``.
    Columns of the same names are replaced.
    """
    words = F.col("_words")
    hashes, repeated, covered = _repeat_words("_words")
    return (
        docs
        .withColumns({
            "_words": F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), WORD_SPACE), ""),
            "_lines": F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                               lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        })
        .withColumns({"_windows": hashes})
        .withColumns({"_repeated": repeated})
        .withColumns({
            "n_words": F.size(words).cast("bigint"),
            "word_chars": F.char_length(F.array_join(words, "")).cast("bigint"),
            "n_symbols": F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_lines": F.size("_lines").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "n_repeat_words": covered,
            "n_stop_words": F.size(F.filter(words, lambda x: F.lower(x).isin(STOP_WORDS))).cast("bigint"),
            "n_letter_words": F.size(F.filter(words, lambda x: x.rlike(r"\p{L}"))).cast("bigint"),
        })
        .drop("_words", "_lines", "_windows", "_repeated")
    )


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


MEASURES = {
    "n_words": lambda: F.col("n_words"),
    "repeat_word_ratio": lambda: _ratio("n_repeat_words", "n_words"),
    "mean_word_chars": lambda: _ratio("word_chars", "n_words"),
    "symbol_ratio": lambda: _ratio("n_symbols", "n_words"),
    "stop_word_ratio": lambda: _ratio("n_stop_words", "n_words"),
    "letter_word_ratio": lambda: _ratio("n_letter_words", "n_words"),
    "dup_line_ratio": lambda: _ratio("n_dup_lines", "n_lines"),
}


def failed_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a measured text breaks, as one array column."""
    broken = []
    for rule in rules:
        value, tests = MEASURES[rule.measure](), F.lit(False)
        if rule.low is not None:
            tests = tests | (value < rule.low)
        if rule.high is not None:
            tests = tests | (value > rule.high)
        broken.append(F.when(tests, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken))


def apply_rules(docs: DataFrame, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept`` to every row.

    Null and empty texts have no words and fail the length rule.  Every row is
    judged alone, so repeated rows get equal verdicts.
    """
    return (
        measure_texts(docs, text)
        .withColumn("base_failed", F.size(failed_rules(base)) > 0)
        .withColumn("failed_rules", failed_rules(base + rules))
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_rules(documents(spark, source_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Only the documents that pass every rule, with their own columns."""
    judged = apply_rules(docs.select(F.struct("*").alias("_row"), F.col("text").alias("_text")), "_text")
    # Spark moves a filter below the columns it reads, which would compute the measures once
    # per mention; it leaves a filter on a value that depends on the row's place where it is.
    good = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return judged.withColumn("_good", good).filter("_good").select("_row.*")
