"""Quality rules for documents, run as a short-circuit cascade.

Each rule rejects documents by simple measures of the whole text: too few words, words found again and again,
symbols among the words, and so on. A document needs no further rule once one has rejected it, so the order
decides how much work is done. A small sample tells how long each rule takes and how many documents it
rejects; the rule with most rejections for its time comes first. The order never changes what is kept.

All measures are Spark expressions, without Python code for the rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.batches import read_table

BLANKS = " \t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]"
#: Words of a window that counts as repeated when the text has it twice.
WINDOW = 8
#: Documents on which the rules' costs and rejections are estimated.
SAMPLE_ROWS = 500
#: Times below this many seconds can't be told apart.
LEAST_TIME = 0.005

Measure = Callable[[str], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")


def _with_later(step: int) -> Callable[[Column], Column]:
    """Hash each item of an array together with the one ``step`` places later."""

    def pairs(hashes: Column) -> Column:
        first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - step, F.lit(0)))
        return F.zip_with(first, F.slice(hashes, F.lit(step + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    return pairs


def _covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""

    def words_in(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return (x["hash"] == F.get(ordered, i - 1)["hash"]) | (x["hash"] == F.get(ordered, i + 1)["hash"])

        starts = F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["start"]))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    placed = F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("start")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(F.sort_array(placed), words_in))


def _repeated_words(text: Column) -> Column:
    hashes = F.transform(_words(text), lambda word: F.xxhash64(word))
    for step in (1, 2, 4):  # hashes of 2, 4 and then 8 words
        hashes = _let(hashes, _with_later(step))
    return _let(hashes, _covered)


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")),
    "word_chars": lambda text: F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")),
    "n_symbols": lambda text: F.regexp_count(text, F.lit(SYMBOLS)),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": _repeated_words,
    "n_lines": lambda text: F.regexp_count(text, F.lit(r"(?md)^[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D]")),
    "n_echoes": lambda text: _let(_words(text), lambda w: F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1)))),
    "n_letters": lambda text: F.char_length(F.regexp_replace(text, r"\P{L}+", "")),
}


#: What rejects a document, by its measures.
RULES: dict[str, Callable[[Measure], Column]] = {
    "few words": lambda m: m("n_words") < 20,
    "repeated passages": lambda m: 100 * m("n_repeat_words") > 30 * m("n_words"),
    "repeated lines": lambda m: 2 * m("n_dup_lines") > m("n_lines"),
    "repeated words": lambda m: 5 * m("n_echoes") > m("n_words"),
    "symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "word length": lambda m: ~m("word_chars").between(3 * m("n_words"), 10 * m("n_words")),
    "few letters": lambda m: 5 * m("n_letters") < 2 * m("word_chars"),
}
#: Rules whose measures the report gives for every document.
BASE_RULES = ("few words", "repeated passages")
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_of(text: Column) -> Measure:
    """Measures of a text by name; null counts as empty.

    Words are runs of characters other than blanks. ``word_chars`` and ``n_letters`` count characters in
    words and letters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` lines with a word,
    ``n_dup_lines`` those that equal an earlier line, ``n_echoes`` words equal to the one before, and
    ``n_repeat_words`` words in windows of eight that the text has twice or more. Windows are compared by
    64-bit hashes.
    """
    return lambda name: MEASURES[name](F.coalesce(text, F.lit(""))).cast("long")


def cheapest_order(
    docs: DataFrame, rules: Mapping[str, Callable[[Measure], Column]] = RULES, rows: int = SAMPLE_ROWS
) -> list[str]:
    """Names of the rules, those with most rejections for their time on the first ``rows`` documents first."""
    sample = docs.select("text").limit(rows).checkpoint()

    def timed(rejects: Column) -> tuple[int, float]:
        times = []
        for _ in range(2):  # the first run also compiles the expression
            start = time.perf_counter()
            n = sample.agg(F.count_if(rejects)).first()[0]
            times.append(time.perf_counter() - start)
        return n, min(times)

    idle = timed(F.col("text").isNull())[1]
    value = {}
    for name, rule in rules.items():
        rejected, seconds = timed(rule(measure_of(F.col("text"))))
        value[name] = rejected / max(seconds - idle, LEAST_TIME)
    return sorted(rules, key=lambda name: -value[name])


def first_rejection(order: Sequence[str], measure: Measure, rules: Mapping[str, Callable[[Measure], Column]] = RULES) -> Column:
    """Name of the first rule that rejects a document, null if none does; later rules aren't worked out."""
    name, *rest = order
    verdict = F.when(rules[name](measure), name)
    for name in rest:
        verdict = verdict.when(rules[name](measure), name)
    return verdict


def screen(
    docs: DataFrame, order: Sequence[str] | None = None, rules: Mapping[str, Callable[[Measure], Column]] = RULES,
    into: str = "rejected_by",
) -> DataFrame:
    """Add the name of a rule that rejects the document, null for good documents.

    Without an ``order`` the rules go by their value on a sample. It decides which rule is named when several
    reject a document, never whether one does. Null texts count as empty and are rejected. An existing column
    named ``into`` is replaced.
    """
    order = order or cheapest_order(docs, rules)
    return docs.withColumn(into, first_rejection(order, measure_of(F.col("text")), rules))


def screen_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, whether the base rules reject it, and whether all rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    order = cheapest_order(docs, {name: rule for name, rule in RULES.items() if name not in BASE_RULES})
    fresh = measure_of(F.col("text"))
    measured = docs.select("*", *[fresh(name).alias(name) for name in BASE_MEASURES])

    def measure(name: str) -> Column:
        return F.col(name) if name in BASE_MEASURES else fresh(name)

    base_failed = F.lit(False)
    for name in BASE_RULES:
        base_failed = base_failed | RULES[name](measure)
    kept = first_rejection([*BASE_RULES, *order], measure).isNull()
    return measured.select("doc_id", *BASE_MEASURES, base_failed.alias("base_failed"), kept.alias("kept"))
