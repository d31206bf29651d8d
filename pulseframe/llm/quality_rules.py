"""Rules on the form of a text, as a table of thresholds compiled into one Spark projection.

The features are column expressions over the whole text, so a rule set is evaluated in the same
pass that reads the documents, without user functions and without a shuffle. A rule is a row of
the table: a feature and the range in which a document passes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.words import WORD

SYMBOLS = "[#*$%&|<>]"
#: Frequent function words of these languages; the rule on them says nothing about texts in others.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in is that for it as with on be by at from are this or "
    "der die das und von zu mit den ist im dem ein eine des für auf "
    "le la les et de du un une est que dans pour qui au sur "
    "el los las y en por se con para del al lo es una"
).split()
#: feature, least, most: a document passes if all its features lie within these; None is no limit.
THRESHOLDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_chars", 2, 20),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.5),
    ("ellipsis_line_ratio", None, 0.3),
    ("bullet_line_ratio", None, 0.9),
)
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more in the same text.

    Each run becomes one number: its hash, with its place in the lowest bits. Sorting puts equal
    runs side by side and keeps their places in order, so two passes over the numbers suffice.
    """

    def count(words: Column) -> Column:
        def over(size: Column, mask: Column) -> Column:
            runs = F.transform(
                F.sequence(F.lit(0), size - 3),
                lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")),
            )

            def places(runs: Column) -> Column:
                same = lambda a, b: F.coalesce(a.bitwiseXOR(b) <= mask, F.lit(False)) & F.coalesce(a.bitwiseXOR(b) >= 0, F.lit(False))
                twice = F.filter(runs, lambda x, i: same(x, F.get(runs, i - 1)) | same(x, F.get(runs, i + 1)))
                return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask)))

            def covered(places: Column) -> Column:
                steps = F.transform(places, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - x, F.lit(3).cast("long"))))
                return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

            return bound(bound(F.sort_array(runs), places), covered)

        size = F.size(words)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(size))) - 1
        return F.when(size >= 4, bound(mask, lambda mask: over(size, mask))).otherwise(F.lit(0).cast("long"))

    return bound(words, count)


def features(text: Column) -> dict[str, Column]:
    """Counts over a whole text; all are 0 for a null."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    stop = F.array(*map(F.lit, STOP_WORDS))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    return {
        "n_words": count(WORD),
        "word_chars": F.length(text).cast("long") - count(r"[\x20\x09-\x0D]"),
        "n_symbols": count(SYMBOLS),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
        "n_stop_words": count(r"(?i)(?<![^\x20\x09-\x0D])(?:" + "|".join(STOP_WORDS) + r")(?![^\x20\x09-\x0D.,;:!?])"),
        "n_ellipsis_lines": count(r"(?:\.\.\.|…)[\x20\t\r]*(?:\n|$)"),
        "n_bullet_lines": count(r"(?:^|\n)[\x20\t]*[-*•‣·][\x20\t]"),
    }


def ratios() -> dict[str, Column]:
    """What thresholds are set on, from the columns of `features`; 0 where there is nothing to divide by.

    The share of stop words is null, which passes, for texts in a language without a list of them.
    """
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbol_ratio": share("n_symbols", "n_words"),
        "stop_word_ratio": F.when(F.col("has_stop_words"), share("n_stop_words", "n_words")),
        "dup_line_ratio": share("n_dup_lines", "n_lines"),
        "ellipsis_line_ratio": share("n_ellipsis_lines", "n_lines"),
        "bullet_line_ratio": share("n_bullet_lines", "n_lines"),
    }


def compiled(thresholds: tuple[tuple[str, float | None, float | None], ...]) -> Column:
    """One condition for the whole table of thresholds."""
    values = ratios()
    rules = [F.coalesce(values[name] >= least, F.lit(True)) for name, least, _ in thresholds if least is not None]
    rules += [F.coalesce(values[name] <= most, F.lit(True)) for name, _, most in thresholds if most is not None]
    return reduce(lambda a, b: a & b, rules, F.lit(True))


def judge(docs: DataFrame, thresholds: tuple[tuple[str, float | None, float | None], ...] = THRESHOLDS) -> DataFrame:
    """The rows of `docs` as one struct column `row`, with their features, base_failed and kept.

    `docs` needs text; `lang`, if there is such a column, names its language. Without a name, it
    counts as one with a list of stop words. A text fails the base rules if it has fewer than LEAST_WORDS words or if
    more than MOST_REPEATED_PERCENT of them lie in repeated runs of three words; else the
    thresholds decide. A null or empty text has no words and fails.
    """
    judged = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), *(x.alias(n) for n, x in features(docs["text"]).items()))
    listed = F.coalesce(F.lower(F.col("row.lang")).isin(*STOP_WORD_LANGUAGES), F.lit(True)) if "lang" in docs.columns else F.lit(True)
    judged = judged.withColumn("has_stop_words", listed)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compiled(thresholds)).drop("has_stop_words")
