import random
import uuid

import numpy as np
import pyarrow as pa
import xxhash

from reclaim.llm import line_dedup, simhash
from reclaim.llm.exact_dedup import DigestIndex

SPACES = b" \t\n\x0b\x0c\r"


def brute_print(text, shingle):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    label = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def near_texts():
    pick = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "ÉT É", "ét é", "a b c d", "A B C D"]
    for _ in range(25):
        words = pick.choices(vocabulary, k=pick.choice([3, 40, 300]))
        for _ in range(pick.randint(1, 6)):
            copy = list(words)
            copy[pick.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = near_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumnRenamed("doc_id", "key")
    prints = {i: brute_print(t, 4) for i, t in enumerate(texts)}
    assert [simhash.fingerprint(t, 4) for t in texts] == list(prints.values())
    monkeypatch.setattr(simhash, "CELL", 3)
    rows = simhash.near_duplicates(docs, key="key", shingle=4, distance=4).collect()
    assert {r["key"]: r["fingerprint"] % (1 << 64) for r in rows} == prints
    expected = brute_components(prints, 4)
    assert {r["key"]: r["component_id"] for r in rows} == expected
    kept = simhash.keep_one(docs, key="key", shingle=4, distance=4)
    assert sorted(r["key"] for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(docs.limit(0), key="key").count() == 0


def test_every_close_pair_shares_a_bucket():
    pick = random.Random(3)
    masks = [m % (1 << 64) for m in simhash._buckets(4)]
    for _ in range(2000):
        flips = sum(1 << bit for bit in pick.sample(range(64), 4))
        assert any(flips & mask == 0 for mask in masks)


def test_digest_index_keeps_one_of_each_text(spark):
    rows = [(1, "a b"), (2, "a  b\n"), (3, "ab"), (4, None), (5, ""), (6, "\t"), (7, "é"), (7, "é"), (8, "A b")]
    index = DigestIndex(spark, f"digests_{uuid.uuid4().hex}", buckets=4)
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in index.add(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 6, 3, False), (5, 6, 3, False), (6, 6, 3, True),
                     (7, 7, 2, True), (8, 8, 1, True)}
    later = index.add(spark.createDataFrame([(20, "a b longer"), (21, "a b and then some"), (22, "ab    ")], "doc_id int, text string"))
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in later.collect()} == {(20, 20, True), (21, 21, True), (22, 2, False)}
    assert spark.table(index.name).count() == 6
    assert index.add(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def brute_cuts(docs, size):
    """Words of every document that lie in a run of ``size`` words with an earlier place."""
    first, cut = {}, {key: set() for key, _ in docs}
    for key, text in sorted(docs):
        word = (text or "").encode().split()
        for at in range(len(word) - size + 1):
            if first.setdefault(tuple(word[at:at + size]), (key, at)) != (key, at):
                cut[key] |= set(range(at, at + size))
    return cut


def test_repeated_passages_equal_a_comparison_of_all_runs(spark):
    pick = random.Random(5)
    fresh = (f"w{i}" for i in range(10 ** 6))
    passages = [[next(fresh) for _ in range(n)] for n in (9, 10, 11, 14, 40, 200)]
    docs = [(90, None), (91, ""), (92, "x " * 9), (93, "\u00e9 " + " ".join(passages[3]))]
    for i in range(60):
        parts = [some for _ in range(pick.randint(0, 4)) for some in ([next(fresh) for _ in range(pick.randint(0, 30))], pick.choice(passages), [next(fresh)])]
        docs.append((i, "".join(w + pick.choice([" ", " ", " ", "\n", " \n\n"]) for some in parts for w in some)))
    frame = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id int, text string, cuts string")
    out = line_dedup.remove_repeats(frame, min_words=10)
    assert out.columns == ["doc_id", "text", "cuts", "repeats"]
    cut = brute_cuts(docs, 10)
    found = {r["doc_id"]: r for r in out.collect()}
    for i, t in docs:
        assert (found[i]["text"] or "").split() == [w for n, w in enumerate((t or "").split()) if n not in cut[i]]
        assert found[i]["repeats"]["words"] == len(cut[i])
        assert cut[i] or found[i]["text"] == t
    assert sum(map(bool, cut.values())) > 10
    assert line_dedup.remove_repeats(frame.limit(0)).count() == 0


def test_a_shorter_quotation_does_not_hide_a_repeated_passage(spark):
    pick = random.Random(11)
    fresh = (f"w{i}" for i in range(10 ** 6))
    some = lambda n: [next(fresh) for _ in range(n)]
    docs = []
    for i in range(0, 900, 3):
        passage = some(pick.randint(20, 26))
        at, size = pick.randint(0, 6), pick.randint(10, 19)
        docs += [(i, some(15) + passage[at:at + size] + some(15)), (i + 1, some(15) + passage + some(15)), (i + 2, some(15) + passage + some(15))]
    docs = [(i, " ".join(words)) for i, words in docs]
    out = line_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id int, text string"), min_words=20)
    cut = brute_cuts(docs, 20)
    assert {r["doc_id"]: r["repeats"]["words"] for r in out.collect()} == {i: len(cut[i]) for i, _ in docs}


def test_rows_that_share_a_key_have_their_own_cuts(spark):
    shared, own = (" ".join(f"{c}{i}" for i in range(100)) for c in "ab")
    docs = spark.createDataFrame([(1, shared), (2, shared), (2, own), (None, shared)], "doc_id int, text string")
    found = line_dedup.remove_repeats(docs).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found) == [(0, shared), (1, shared), (2, ""), (2, own)]


def test_a_passage_repeated_in_a_row_stays_once(spark):
    for n in (20, 23, 29, 45):
        for times in (2, 3, 7):
            words = [f"w{i}" for i in range(n)]
            docs = spark.createDataFrame([(1, " ".join(["before", *words * times, "after"]))], "doc_id int, text string")
            assert line_dedup.remove_repeats(docs, min_words=20).first()["text"].split() == ["before", *words, "after"]


def test_texts_read_together_have_the_fingerprints_of_each_alone():
    pick = random.Random(5)
    texts = [None, "", " \n", *["".join(pick.choice(["a", "é", "b\0", "日"]) + pick.choice(["", " ", "\t", "\r\n"]) for _ in range(pick.randint(1, 900))) for _ in range(40)]]
    texts.append(" ".join(str(i) for i in range(200_000)))

    def prints(some):
        word, first = line_dedup.word_hashes(pa.array(some, pa.string()))
        row = np.repeat(np.arange(len(some)), np.diff(first))
        at, hashes = line_dedup.fingerprints(word, first[row + 1] - np.arange(len(word)), 20)
        return word.tolist(), list(zip(row[at].tolist(), (at - first[row[at]]).tolist(), hashes.tolist()))
    word, together = prints(texts)
    assert together == [(i, *found[1:]) for i, t in enumerate(texts) for found in prints([t])[1]]
    plain = [w for t in texts for w in (t or "").encode().split()]
    assert len(word) == len(plain) and len(set(word)) == len(set(plain)) == len(set(zip(word, plain)))


def test_white_space_around_a_cut():
    def cut(text, *runs):
        return line_dedup.without_words(text, list(runs))
    assert cut("a b c d", (1, 3)) == ("a d", 1, 2)
    assert cut("a\nb c\nd", (1, 3)) == ("a\nd", 1, 2)
    assert cut("a b c\nd", (1, 3)) == ("a\nd", 1, 2)
    assert cut("a\nb c d", (1, 3)) == ("a\nd", 1, 2)
    assert cut(" a b ", (0, 1), (1, 9)) == (" ", 1, 2)
