import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reclaim.llm import mixing, quality

ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one two three four five " * 9, "b"),
       (5, "a b c d e f a b c d e x y z q r s t u v w a b c d e", None), (6, "x\nx\n\nx y\nx y\nz " + "w " * 3000, "a"),
       (7, "Menu | Home | News | Sport | Help\n" * 4 + "A plain closing line.", "b"), (8, "é ü\xa0ö " * 12, "c"), (8, "é ü\xa0ö " * 12, "c")]


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_counts_equal_a_direct_count(spark):
    docs = spark.createDataFrame(ODD, "doc_id int, text string, quality string")
    rows = quality.judge(docs.withColumnRenamed("quality", "source")).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        q = row["quality"]
        assert (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"], q["base_failed"]) == brute_counts(row["text"])
    assert quality.judge(docs.limit(0)).count() == 0


def test_lines_go_before_documents(spark):
    prose = "The house stood on a hill, and nobody had lived there for years.\n" * 1 + "At night the wind moved through its open doors and windows."
    rows = [(1, prose, 0), (2, prose + "\nHome | News | Sport | Help | About", 0), (3, "Home | News | Sport | Help\n" * 3 + "We met at noon.", 0),
            (4, "WIN!! BIG!! NOW!! CALL!! TODAY!! GET!! CASH!! FOR!! FREE!! STUFF!! HERE!!", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_words int")
    kept = {r["doc_id"]: r["text"] for r in quality.keep_good(docs).collect()}
    assert kept == {1: prose, 2: prose}


def test_recipes_are_no_page_furniture(spark):
    lines = {"Bake the cookies for ten minutes.": True, "• 2 large eggs": True, "> Yes": True, "This site uses cookies.": False,
             "Read our Cookie Policy": False, "Home | News | Help": False, "| Home | News": False, "|": False}
    found = spark.createDataFrame([(x,) for x in lines], "line string").select("line", quality.good_line(F.col("line")).alias("good"))
    assert {r["line"]: r["good"] for r in found.collect()} == lines


def brute_targets(sizes, weights=(5, 2, 1), most=3):
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sources)}
    target, free, left = {}, set(sources), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_each_source_comes_near_its_target(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7919 % 97)), ["big", "big", "big", "mid", "small", None][i % 6]) for i in range(3000)]
    rows += [(5000, "w " * 40, "tiny"), (5001, None, "empty"), (5002, "", None)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert len(mixed) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
    expected = brute_targets(dict(sizes))
    for s in sizes:
        assert abs(target[s] - expected[s]) < 1e-6 * (1 + expected[s])
        assert abs(taken[s] - expected[s]) <= 2 * 97


def test_taking_repeats_documents_and_reruns_agree(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 9), "ab"[i % 2], "x") for i in range(200)], "doc_id int, text string, source string, rank string")
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix(docs).collect() if r["copies"]}
    taken = mixing.take(docs)
    assert taken.columns == docs.columns
    assert Counter(r["doc_id"] for r in taken.collect()) == copies
    assert mixing.take(docs.limit(0)).count() == 0
