import random

import pytest

from reclaim.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts, min_count, ratio):
    known = {w: n for w, n in counts if w and n >= min_count}
    around = {w: [v for v in known if near(w, v)] for w in known}
    form = {}
    for w, found in around.items():
        best = min(found, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= ratio * known[w] else None
    out = set()
    for w in known:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, known[w], len(around[w]), form[w], known.get(form[w]), root))
    return out


@pytest.fixture()
def many_tasks(spark):
    """Keeps small partitions apart, so that branches of the tries reach over several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("letters", ["ab", "abcdéÿ"])
def test_variants_equal_a_comparison_of_all_words(spark, many_tasks, letters):
    pick = random.Random(len(letters))
    words = {"".join(pick.choices(letters, k=pick.randint(1, 7))) for _ in range(700)} | {"", "a" * 3000, "a" * 2999, "a" * 1500 + "b" + "a" * 1499}
    counts = [(w, pick.choice([1, 2, 2, 3, 20, 30, 200, 200, 3000])) for w in sorted(words)]
    df = spark.createDataFrame([*counts, (None, 5)], "word string, n bigint").repartition(5)
    found = spelling.variants(df, min_count=2, ratio=10)
    assert {tuple(r) for r in found.collect()} == brute_force(counts, 2, 10)
    assert found.count() == len({w for w, n in counts if w and n > 1})


def test_words_of_texts(spark):
    texts = [("Straße STRASSE straße-x strasse2strasse İstanbul",), (None,), ("",), ("Éclairs éclairs éclairs",)]
    docs = spark.createDataFrame(texts, "text string")
    found = {tuple(r) for r in spelling.word_counts(docs, min_length=6).collect()}
    assert found == {("straße", 2), ("strasse", 3), ("stanbul", 1), ("Éclairs", 1), ("éclairs", 2)}
    assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0
