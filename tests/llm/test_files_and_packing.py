import base64
import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from reclaim.llm import packing, token_files, warc
from reclaim.llm.tokens import TextEncoder, tokenizer_file

TEXTS = [None, "", " \n", "One two, three.", "it's THE END", "ÀÉ x́ J̌", "<|endoftext|> <|ENDOFTEXT|>", "word " * 3000, "a.b,c. ,. d", "One two, three."]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("word_bpe_49k.json")


def test_word_by_word_ids_equal_the_tokenizer(vocabulary):
    direct = Tokenizer.from_file(vocabulary)
    pick = random.Random(2)
    alphabet = [*"ab 'stll\n\t\x0b\x1c\x85\xa0　́̈é É Σσς1 2,.#İJTh", "<|endoftext|>", "'ll"]
    texts = TEXTS + ["".join(pick.choices(alphabet, k=pick.randint(0, 14))) for _ in range(5000)]
    encoder = TextEncoder(vocabulary)
    encoder.WORDS = encoder.BLOCK = 50
    encoder._forget()
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == direct.encode(text or "", add_special_tokens=False).ids
    whole = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    assert [x.tolist() for x in whole.encode(["a  b", None])] == [whole._ids("a  b"), []]


def test_token_files_round_trip(spark, scratch, vocabulary):
    direct = Tokenizer.from_file(vocabulary)
    rows = [(len(TEXTS) - i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, part string").repartition(3)
    files = token_files.write(docs, scratch, vocabulary, end_id=1)
    found = {r["key"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read(files, scratch).collect()}
    start = 0
    for key, text, _ in sorted(rows):
        ids = [*direct.encode(text or "", add_special_tokens=False).ids, 1]
        assert found.pop(key) == (start, ids)
        start += len(ids)
    assert not found
    one = token_files.TokenFile(fs.LocalFileSystem(), files.first()["file"])
    assert one.find(int(one.keys[-1])).tolist() == one.ids(len(one) - 1).tolist() and one.find(10**9) is None
    assert token_files.read(token_files.write(docs.limit(0), scratch, vocabulary, 1), scratch).count() == 0


def test_damaged_ids_are_noticed(scratch):
    store, path = fs.LocalFileSystem(), f"{scratch}/one.ids.zst"
    out = token_files.TokenFileWriter(store, path, 2)
    out.add(5, np.arange(100, dtype=np.uint32))
    out.close()
    file = token_files.TokenFile(store, path)
    file.frames[0, 2] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        file.ids(0)


def test_packing_places_every_piece_once(spark, vocabulary):
    pick = random.Random(4)
    texts = TEXTS + [" ".join(["word"] * pick.randint(1, 150)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    placed = packing.pack(packing.pieces(docs, vocabulary, capacity=100), capacity=100).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in placed:
        pieces[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    direct = Tokenizer.from_file(vocabulary)
    for key, text in enumerate(texts):
        ids = [*direct.encode(text or "", add_special_tokens=False).ids, 0]
        assert sorted(pieces[key]) == [(n, at, ids[at:at + 100]) for n, at in enumerate(range(0, len(ids), 100))]
    for held in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(held))]
        assert [offset for offset, _ in sorted(held)] == ends[:-1] and ends[-1] <= 100
    assert len(sequences) <= math.ceil(sum(r["length"] for r in placed) / 100) * 1.02 + 1
    assert packing.pack(packing.pieces(docs.limit(0), vocabulary)).count() == 0


def test_plans_hold_the_histogram_and_come_near_the_bound():
    pick = random.Random(1)
    for histogram in ({}, {7: 1}, {100: 3}, {51: 40}, {60: 30, 40: 30, 20: 5}, Counter(pick.randint(1, 100) for _ in range(5000))):
        made = packing.plan(histogram, 100)
        held = Counter()
        for one, n in made:
            assert sum(one) <= 100
            for length in one:
                held[length] += n
        assert held == Counter(histogram)
        bound = max(math.ceil(sum(k * n for k, n in histogram.items()) / 100), sum(n for k, n in histogram.items() if k > 50))
        assert sum(n for _, n in made) <= bound * 1.01 + 1


def test_archives_round_trip(spark, scratch):
    rows = [(3, "http://a/\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (9, "", ""), (4, "http://c", "x\r\n\r\n" * 30000),
            (5, "http://d", "WARC/1.1\r\nContent-Length: 3\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(2)
    found = {r["page_id"]: r for r in warc.read(warc.write(pages, scratch), scratch).collect()}
    assert len(found) == len(rows)
    revisits = {3: 1, 9: 2}
    for key, _, html in rows:
        body, r = (html or "").encode(), found[key]
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode() and r["payload_bytes"] == len(body)
        assert (r["record_type"], r["refers_to"]) == (("revisit", revisits[key]) if key in revisits else ("response", None))
        assert r["payload"] == (None if key in revisits else body)
    long_only = warc.read(warc.write(pages, scratch, min_bytes=100), scratch)
    assert long_only.where("record_type = 'revisit'").count() == 0
    assert warc.read(warc.write(pages.limit(0), scratch), scratch).count() == 0
