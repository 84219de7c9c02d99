"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression of the text; nothing leaves the JVM and
nothing is shuffled. Intermediate arrays are bound with :func:`bind`, so that each
is computed once per text however often it is used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, Spanish and French.
STOP_WORDS = ("the of and to in is that for it as was with by on are this from at which or "
              "der die und das den von zu mit ist ein eine im auf für nicht dem des "
              "de la que el en y los las del un una por con para "
              "le les et des une dans est du pour qui sur au").split()

#: measure, lowest and highest accepted value (None: no limit). A text passes if every measure does.
RULES: list[tuple[str, float | None, float | None]] = [
    ("n_words", 50, None),
    ("repeat_word_ratio", None, 0.5),
    ("mean_word_length", 1.5, 20),
    ("symbol_word_ratio", None, 0.3),
    ("stop_word_ratio", 0.005, None),
    ("duplicate_line_ratio", None, 0.5),
]
#: Rules that every use of the table keeps: length and repetition.
BASE_MEASURES = ("n_words", "repeat_word_ratio")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a ``window``-word sequence found twice or more among ``words``.

    Sequences are sorted by hash with their positions; one that has an equal
    neighbour is repeated. Each covers its words up to the next repeated one.
    """
    count = F.size(words)

    def covered(places: Column) -> Column:
        gaps = F.zip_with(F.slice(places, 2, F.greatest(F.size(places) - 1, F.lit(0))),
                          F.slice(places, 1, F.greatest(F.size(places) - 1, F.lit(0))),
                          lambda after, before: F.least(after - before, F.lit(window)))
        return F.when(F.size(places) == 0, F.lit(0)).otherwise(
            F.aggregate(gaps, F.lit(window), lambda total, gap: total + gap))

    def places(found: Column) -> Column:
        empty = F.struct(F.lit(None).cast("long").alias("h"), F.lit(-1).alias("i"))
        before = F.concat(F.array(empty), F.slice(found, 1, F.size(found) - 1))
        after = F.concat(F.slice(found, 2, F.size(found) - 1), F.array(empty))
        marked = F.zip_with(F.zip_with(found, before, lambda x, y: F.struct(
            x["h"].alias("h"), x["i"].alias("i"), (x["h"] == y["h"]).alias("twin"))), after,
            lambda x, y: F.when(F.coalesce(x["twin"], F.lit(False)) | (F.coalesce(x["h"] == y["h"], F.lit(False))),
                                x["i"]))
        return F.array_sort(F.filter(marked, lambda i: i.isNotNull()))

    rest = [F.slice(words, k + 1, F.greatest(count - window + 1, F.lit(0))) for k in range(window)]
    joined = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: F.concat(x, F.lit(" "), y)), rest)
    hashed = F.transform(joined, lambda text, i: F.struct(F.xxhash64(text).alias("h"), i.alias("i")))
    return F.when(count < window, F.lit(0)).otherwise(
        bind(F.array_sort(hashed), lambda found: bind(places(found), covered))).cast("long")


def measures(text: Column) -> Column:
    """Counts and ratios of a text as one struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    symbols = "[^" + SYMBOLS + "]+"

    def of_lines(lines: Column) -> Column:
        filled = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return bind(filled, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                               (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            repeated_words(words).alias("n_repeat_words"))

    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    return bind(F.struct(bind(words, of_words).alias("w"), bind(F.split(text, "\n"), of_lines).alias("l"),
                         F.length(F.regexp_replace(text, symbols, "")).cast("long").alias("s")),
                lambda x: F.struct(
                    *[x["w"][c].alias(c) for c in ("n_words", "word_chars", "n_stop_words", "n_repeat_words")],
                    x["s"].alias("n_symbols"), x["l"]["n"].alias("n_lines"),
                    x["l"]["repeated"].alias("n_dup_lines")))


def ratios(m: Column) -> dict[str, Column]:
    """The measures that rules may name, from the struct of :func:`measures`."""
    def per(part: str, whole: str) -> Column:
        return F.when(m[whole] > 0, m[part] / m[whole]).otherwise(F.lit(0.0))

    return {
        "n_words": m["n_words"],
        "repeat_word_ratio": per("n_repeat_words", "n_words"),
        "mean_word_length": per("word_chars", "n_words"),
        "symbol_word_ratio": per("n_symbols", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "duplicate_line_ratio": per("n_dup_lines", "n_lines"),
    }


def passes(m: Column, rules: list[tuple[str, float | None, float | None]]) -> Column:
    """True where every rule's measure lies within its limits."""
    known = ratios(m)
    tests = [known[name] >= low for name, low, _ in rules if low is not None]
    tests += [known[name] <= high for name, _, high in rules if high is not None]
    return reduce(Column.__and__, tests, F.lit(True))


def apply_rules(docs: DataFrame, rules: list[tuple[str, float | None, float | None]] | None = None,
                text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``quality``: counts, ``base_failed`` and ``kept``.

    ``base_failed`` is true for texts of fewer than 50 words or with more than
    half of their words in repeated three-word sequences. Empty and null texts
    have no words and fail.
    """
    rules = RULES if rules is None else rules
    base = [rule for rule in RULES if rule[0] in BASE_MEASURES]
    return docs.withColumn("quality", bind(measures(F.col(text_column)), lambda m: F.struct(
        m.alias("counts"), (~passes(m, base)).alias("base_failed"),
        (passes(m, base) & passes(m, rules)).alias("kept"))))
