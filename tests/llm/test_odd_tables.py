"""Every operator on rows with nulls in all columns, repeated rows, no rows, and columns named like its own."""

import uuid

import pytest

from reclaim.llm import html_text, line_dedup, mixing, packing, pii, quality, simhash, substring_dedup, token_files, warc
from reclaim.llm.exact_dedup import DigestIndex
from reclaim.llm.tokens import tokenizer_file

#: Names that the operators use for columns of their own.
CLASHING = ("key", "row", "rank", "n", "size", "digest", "fingerprint", "component", "cuts", "lines", "words", "copies", "spans",
            "_key", "_copy", "_task", "_place", "target", "length", "payload", "host", "marks", "start", "q")
PASSAGE = " ".join(f"word{i}" for i in range(60))
LONG = " ".join(f"long{i % 5000}" for i in range(200_000))
TEXTS = [(1, "a", PASSAGE), (2, "a", PASSAGE), (2, "a", PASSAGE), (3, None, None), (4, "b", ""), (5, "b", " \n\t"), (6, None, LONG)]


def frame(spark, rows, columns=("doc_id", "source", "text")):
    schema = f"{columns[0]} bigint, {columns[1]} string, {columns[2]} string"
    docs = spark.createDataFrame(rows, schema)
    return docs.selectExpr("*", *[f"'own' as `{c}`" for c in CLASHING])


def encoded(docs, folder):
    return token_files.read(token_files.write(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=1), folder)


def archived(docs, folder):
    return warc.read(warc.write(docs, folder, html="text", url="source", key="doc_id"), folder)


#: Operators that return one row per input row.
ONE_TO_ONE = {
    "near duplicates": lambda docs, folder: simhash.near_duplicates(docs),
    "personal data": lambda docs, folder: pii.find(docs),
    "archives": archived,
    "token files": encoded,
    "exact duplicates": lambda docs, folder: DigestIndex(docs.sparkSession, f"digests_{uuid.uuid4().hex}", 2).add(docs),
    "quality": lambda docs, folder: quality.judge(docs),
    "page text": lambda docs, folder: html_text.extract(docs, html="text", url="source", key="doc_id"),
    "line dedup": lambda docs, folder: line_dedup.remove_repeats(docs),
    "substring dedup": lambda docs, folder: substring_dedup.remove_repeats(docs),
    "mix": lambda docs, folder: mixing.mix(docs),
}


@pytest.mark.parametrize("name", ONE_TO_ONE)
def test_every_row_has_a_result(spark, scratch, name):
    assert ONE_TO_ONE[name](frame(spark, TEXTS), f"{scratch}/rows").count() == len(TEXTS)
    assert ONE_TO_ONE[name](frame(spark, []), f"{scratch}/none").count() == 0


def test_null_keys(spark, scratch):
    rows = [*TEXTS, (None, "a", PASSAGE), (None, None, None)]
    for name in ("near duplicates", "personal data", "exact duplicates", "quality", "page text", "line dedup", "substring dedup", "mix"):
        assert ONE_TO_ONE[name](frame(spark, rows), f"{scratch}/{name}").count() == len(rows), name


def test_filters_keep_the_columns_of_their_input(spark):
    docs = frame(spark, TEXTS)
    for kept in (quality.keep_good(docs), simhash.keep_one(docs), mixing.take(docs.dropDuplicates(["doc_id"]))):
        assert kept.columns == docs.columns
        assert {r["key"] for r in kept.collect()} <= {"own"}


def test_rows_with_repeated_and_null_keys_stand_for_themselves(spark):
    other = " ".join(f"other{i}" for i in range(60))
    docs = frame(spark, [(1, "a", PASSAGE), (1, "a", PASSAGE), (None, "a", PASSAGE), (None, "a", other)])
    assert sorted((r["doc_id"] or 0, r["text"]) for r in simhash.keep_one(docs).collect()) == [(0, other), (1, PASSAGE)]
    # A single source is its own target, so every row is taken once.
    assert sorted(r["doc_id"] or 0 for r in mixing.take(docs).collect()) == [0, 0, 1, 1]


def test_packing_of_no_rows_and_null_texts(spark):
    tokenizer = tokenizer_file("word_bpe_49k.json")
    placed = packing.pack(packing.pieces(frame(spark, TEXTS), tokenizer).drop("ids")).collect()
    assert {r["doc_id"] for r in placed} == {1, 2, 3, 4, 5, 6}
    assert [r["length"] for r in placed if r["doc_id"] == 3] == [1]
    assert packing.pack(packing.pieces(frame(spark, []), tokenizer).drop("ids")).count() == 0
