"""Quality rules against plain Python, on made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtside.llm import quality_rules as q


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_lines": len(lines),
        "n_echoes": sum(a == b for a, b in zip(words, words[1:])), "n_letters": sum(ch.isalpha() for ch in text),
    }


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "x", "a " * 50_000, "é ü 漢字   end", "a\r\n\r\nb c\na\r", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8"]
    for n in range(150):
        words = [rng.choice(["one", "two", "#3", "vier", "fünf"][: 2 + n % 4]) for _ in range(n)]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t ", "\n\n"]) for w in words))
    return texts


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_measures_equal_plain_python(spark):
    texts = made_up_texts()
    measure = q.measure_of(F.col("text"))
    rows = docs(spark, texts).select("doc_id", *[measure(name).alias(name) for name in q.MEASURES]).collect()
    for row in rows:
        assert row.asDict() == {"doc_id": row.doc_id, **plain_measures(texts[row.doc_id])}


GOOD = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
REJECTED = {
    "few words": "Only a few words here.", "repeated passages": GOOD[:200] + "\t" + GOOD[:200], "symbols": GOOD.replace(" w", " #w"),
    "repeated words": " ".join(w + " " + w for w in GOOD.split()), "repeated lines": "\n".join(["again"] * 6 + GOOD.split()[:4] + ["again"] * 15),
    "word length": " ".join(w * 3 for w in GOOD.split()),
    "few letters": " ".join(str(1000 + i) for i in range(60)),
}


@pytest.mark.parametrize("order", [list(q.RULES), list(q.RULES)[::-1], None])
def test_each_rule_rejects_and_order_never_decides(spark, order):
    rows = docs(spark, [GOOD, *REJECTED.values()])
    named = {r.doc_id: r.rejected_by for r in q.screen(rows, order).collect()}
    assert named[0] is None
    assert all(named[i] for i in range(1, len(named)))


@pytest.mark.parametrize("name", list(q.RULES))
def test_each_rule_alone(spark, name):
    assert q.screen(docs(spark, [GOOD, REJECTED[name]]), [name]).orderBy("doc_id").collect()[1].rejected_by == name


def test_rules_that_reject_much_come_first(spark):
    rows = docs(spark, [GOOD + " #### #### #### #### #### ####"] * 200)
    assert q.cheapest_order(rows)[0] == "symbols"


def test_empty_table_and_clashing_column(spark):
    rows = docs(spark, [GOOD]).withColumn("rejected_by", F.lit(5)).withColumn("n_words", F.lit("x"))
    assert q.screen(rows).first().rejected_by is None
    assert q.screen(rows.where("false")).count() == 0
