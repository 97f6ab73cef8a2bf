"""Secrets in text: known shapes, and strings that look random.

Three patterns find assigned credentials, access keys and long hexadecimal
strings.  Other long strings are judged by Shannon entropy: a window slides over
the string, the count of the entering and of the leaving character update the
entropy, and the highest value is held against the limit of the string's
character class.  Strings on the allow-list pass, and fillers inside a string
only excuse the windows that they touch.  Everything is a column expression
inside one scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.tables import documents

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+"""
          r"([A-Za-z0-9+/_.=-]++)")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Long runs of the base-64 alphabet, judged by entropy.
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
MIN_VALUE = 6
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

WINDOW = 20
#: Character classes, first match wins, with the entropy in bits that marks a secret.
ENTROPY_LIMITS = ((r"^[0-9]+$", 4.0), (r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.75), (r"", 3.85))
#: A plain part of a path: a word, a number or both.
PART = r"(?:[A-Z]?[a-z]++(?:[A-Z][a-z]++)*+|[A-Z]++)?[0-9]{0,8}+"
#: Strings that only look random: plain words, UUIDs, and paths that have plain parts from end to end.
ALLOWED = (r"^[^0-9]*$|^[^A-Za-z]*$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           rf"|^(?=.*/[A-Za-z]+/){PART}(?:[-_/]{PART})*+$")
FILLERS = r"(?i)xxxx|0123456789|abcdefgh|example|sample|placeholder|dummy"
MASK = "[secret]"
#: Code points of a page.
PAGE = 2048


def top_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy in bits of any ``window`` characters of a string.

    The sum of c * log2(c) over the window's character counts changes only by
    the entering and the leaving character.  Strings shorter than the window
    have 0.
    """
    cost = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])

    def step(state: Column, i: Column) -> Column:
        chars = state["chars"]
        full = i >= window
        held = F.slice(chars, F.greatest(i - window, F.lit(0)) + 1, F.least(i, F.lit(window)))
        old, new = F.get(chars, i - window), F.get(chars, i)
        n_old = F.when(full, window - F.size(F.array_remove(held, old))).otherwise(0)
        n_new = F.size(held) - F.size(F.array_remove(held, new)) - F.when(full & (old == new), 1).otherwise(0)
        total = (state["total"] - F.when(full, F.get(cost, n_old) - F.get(cost, n_old - 1)).otherwise(0.0)
                 + F.get(cost, n_new + 1) - F.get(cost, n_new))
        return F.struct(chars.alias("chars"), total.alias("total"),
                        F.when(i >= window - 1, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    start = F.struct(F.regexp_extract_all(value, F.lit("."), F.lit(0)).alias("chars"), F.lit(0.0).alias("total"),
                     F.lit(window * math.log2(window)).alias("least"))
    return F.aggregate(F.sequence(F.lit(0), F.char_length(value) - 1), start, step,
                       lambda s: math.log2(window) - s["least"] / window)


def looks_random(value: Column) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(ENTROPY_LIMITS):
        limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)
    pieces = F.filter(F.split(value, FILLERS), lambda piece: F.char_length(piece) >= WINDOW)
    return F.when(value.rlike(ALLOWED), False).otherwise(F.exists(pieces, lambda piece: top_entropy(piece) >= limit))


def running(values: Column, merge) -> Column:
    """Each element merged with all before it, for sums or maxima.

    Every round reaches back twice as far as the one before, so the time grows
    hardly faster than the array.
    """
    def reach(held: Column, back: Column) -> Column:
        return F.transform(held, lambda value, place: F.when(place >= back, merge(value, F.get(held, place - back))).otherwise(value))

    rounds = F.transform(F.sequence(F.lit(0), F.log2(F.size(values).cast("double")).cast("int")), lambda n: F.pow(F.lit(2), n).cast("int"))
    return F.when(F.size(values) > 1, F.aggregate(rounds, values, reach)).otherwise(values)


def _spans(kind: str, keep) -> Column:
    """Spans of one kind from its matches and the pieces of text between them."""
    found = F.col(f"_found_{kind}")

    def span(match: Column, place: Column) -> Column:
        end = F.get(f"_ends_{kind}", place)
        return F.when(keep(match), F.struct((end - F.char_length(match["text"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end")))

    return F.filter(F.transform(found, span), lambda s: s.isNotNull())


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: spans ``start, rank, end`` in code points, end exclusive.

    ``rank`` is the kind's place in ``KINDS``; spans are ordered by start, then
    rank.  Within a kind they do not overlap.  Null and empty texts have none.
    """
    rules = {
        "assign": (ASSIGN, lambda m: F.char_length(m["value"]) >= MIN_VALUE),
        "access": (ACCESS, lambda m: F.lit(True)),
        "hex": (HEX, lambda m: F.lit(True)),
        "random": (RANDOM, lambda m: looks_random(m["text"])),
    }
    body = F.coalesce(F.col(text), F.lit(""))

    def found(kind: str, pattern: str) -> Column:
        whole = F.regexp_extract_all(body, F.lit(pattern), F.lit(0))
        value = F.regexp_extract_all(body, F.lit(pattern), F.lit(1)) if kind == "assign" else whole
        matches = F.zip_with(whole, value, lambda m, v: F.struct(m.alias("text"), v.alias("value")))
        return F.when(F.size(f"_gaps_{kind}") > 1, matches).otherwise(
            F.array().cast("array<struct<text:string,value:string>>"))

    def ends(kind: str) -> Column:
        lengths = F.transform(f"_found_{kind}", lambda m, n: F.char_length(F.get(f"_gaps_{kind}", n)) + F.char_length(m["text"]))
        return running(lengths, lambda a, b: a + b)

    return (
        docs
        .withColumns({f"_gaps_{k}": F.split(body, p) for k, (p, _) in rules.items()})
        .withColumns({f"_found_{k}": found(k, p) for k, (p, _) in rules.items()})
        .withColumns({f"_ends_{k}": ends(k) for k in rules})
        .withColumn("secrets", F.sort_array(F.concat(*[_spans(k, keep) for k, (_, keep) in rules.items()])))
        .drop(*[f"_{part}_{k}" for part in ("gaps", "found", "ends") for k in rules])
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(text: Column, spans: Column, mask: str = MASK) -> Column:
    """``text`` with every stretch that ``spans`` cover replaced by ``mask``.

    The text is first cut into pages of equal length, so that a stretch is found
    without reading all text before it.
    """
    def masked(known: Column) -> Column:
        covered, pages = known["ends"], known["pages"]

        def part(start: Column, end: Column) -> Column:
            page = F.floor(start / PAGE).cast("int")
            some = F.slice(pages, page + 1, F.floor(end / PAGE).cast("int") - page + 1)
            return F.substring(F.array_join(some, ""), start - page * PAGE + 1, end - start)

        # text from where all earlier spans end, for spans that begin there or later
        def before(s: Column, n: Column) -> Column:
            at = F.when(n > 0, F.get(covered, n - 1)).otherwise(0)
            return F.when(s["start"] >= at, F.concat(part(at, s["start"]), F.lit(mask))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, before), ""), part(F.element_at(covered, -1), F.char_length(text)))

    ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    # both are bound once, as the only element of an array
    known = F.array(F.struct(ends.alias("ends"), pages.alias("pages")))
    return F.when(F.size(spans) > 0, F.get(F.transform(known, masked), 0)).otherwise(text)


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets found in every document."""
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))
    ranks = F.transform("secrets", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("bigint").alias(f"n_{kind}")
              for i, kind in enumerate(BASE_KINDS)]
    return find_secrets(documents(spark, source_dir).select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def mask_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked and ``n_chars`` counted anew."""
    found = find_secrets(docs.select(F.struct("*").alias("_row"), F.col("text").alias("_text")), "_text")
    clean = found.withColumn("_text", mask_secrets(F.col("_text"), F.col("secrets")))
    changed = F.size("secrets") > 0
    values = {"text": F.col("_text"),
              "n_chars": F.when(changed, F.char_length("_text")).otherwise(F.col("_row.n_chars"))}
    kinds = dict(docs.dtypes)
    return clean.select(*[values[c].cast(kinds[c]).alias(c) if c in values else F.col(f"_row.`{c}`")
                          for c in docs.columns])
