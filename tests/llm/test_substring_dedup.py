import random
from collections import defaultdict

import numpy as np
import pytest

from reclaim.llm import substring_dedup


def brute_force(texts, size):
    """(words that stay, words before) of every text, comparing the words of all windows."""
    split = [(t or "").encode().split() for t in texts]
    places = defaultdict(list)
    for i, words in enumerate(split):
        for at in range(len(words) - size + 1):
            places[tuple(words[at:at + size])].append((i, at))
    gone = {(i, at + k) for found in places.values() if len(found) > 1 for i, at in found for k in range(size)}
    return [(b" ".join(w for k, w in enumerate(words) if (i, k) not in gone).decode(), len(words)) for i, words in enumerate(split)]


def mixed_texts():
    pick = random.Random(5)
    fresh = (f"w{i}" for i in range(10 ** 6))
    passages = [[next(fresh) for _ in range(n)] for n in (5, 8, 9, 10, 11, 14, 40, 200)]
    texts = [None, "", " \n\t", "x " * 8, "x " * 9, "x " * 10, "y x " * 12, "é a b\x0bc\x0cd e f g h i j k", "a b " * 5, "a b " * 5]
    for _ in range(150):
        parts = [some for _ in range(pick.randint(0, 4)) for some in ([next(fresh) for _ in range(pick.randint(0, 30))], pick.choice(passages))]
        texts.append("".join(w + pick.choice([" ", " ", "\n", " \n\n"]) for some in parts for w in some))
    return texts + [passages[7] and " ".join(passages[7] * 3)]


@pytest.mark.parametrize("cells", [1 << 29, 8 * substring_dedup.PARTS])
def test_cuts_equal_a_comparison_of_all_windows(spark, monkeypatch, cells):
    """Also with a sketch so small that it takes almost every window for a repeated one."""
    monkeypatch.setattr(substring_dedup, "MOST_CELLS", cells)
    texts = mixed_texts()
    docs = spark.createDataFrame([(None if i % 7 == 0 else i // 2, t, i, "own") for i, t in enumerate(texts)], "doc_id int, text string, id int, starts string").repartition(5)
    out = substring_dedup.remove_repeats(docs, size=9)
    assert out.columns == [*docs.columns, "repeats"]
    found = {r["id"]: (r["text"], r["repeats"]["words"], r["repeats"]["removed"]) for r in out.collect()}
    expected = brute_force(texts, 9)
    assert found == {i: (kept, n, n - len(kept.encode().split())) for i, (kept, n) in enumerate(expected)}
    assert sum(len(kept.split()) < n for kept, n in expected) > 50


def test_a_window_is_never_more_frequent_than_its_run():
    pick = np.random.default_rng(1)
    for letters in (1, 2, 3, 50):
        words = pick.integers(0, letters, 400).astype(np.uint64)
        windows = substring_dedup.run_hashes(words, 12)
        least, runs = substring_dedup.chosen_runs(words, 12)
        assert len(windows) == len(least) == 400 - 11
        for window in set(windows.tolist()):
            same = windows == window
            assert len(set(least[same].tolist())) == 1
            assert same.sum() <= (runs == least[same][0]).sum()


def test_no_rows_and_short_texts(spark):
    docs = spark.createDataFrame([("a b c",), ("a b c",), (None,)], "text string")
    assert sorted(r["text"] for r in substring_dedup.remove_repeats(docs).collect()) == ["", "a b c", "a b c"]
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0
