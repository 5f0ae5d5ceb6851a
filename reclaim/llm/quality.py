"""Quality rules that judge lines first and whole documents by what is left.

Each line is tested for punctuation, navigation and boilerplate; failing lines are
removed, and a document that loses too much of its text is rejected.  Before that, a
document fails on counts of its own: too few words, or too many words inside five-word
runs that the text repeats.  All of it is built-in Spark expressions over single rows,
so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reclaim.llm.text import GAP, SPACES, bind, words

#: Phrases of page furniture; a short line that holds one is boilerplate.
BOILERPLATE = ("all rights reserved", "use cookies", "uses cookies", "use of cookies", "accept cookies", "accept all cookies",
               "cookie policy", "cookie settings", "cookie preferences", "cookie notice", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "lorem ipsum", "click here", "subscribe to our", "sign up for")
RUN = 5


def repeated_words(word: Column) -> Column:
    """Words of an array that lie in a five-word run found twice or more in it.

    Runs are compared by 64-bit hashes.  Only a text with equal hashes pays for the
    sort that brings equal runs together and tells which words they cover.
    """
    runs = F.transform(F.sequence(F.lit(0), F.size(word) - RUN), lambda i: F.xxhash64(*[word[i + k] for k in range(RUN)]))
    counted = bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(_covered(r)))
    return F.when(F.size(word) <= RUN, F.lit(0)).otherwise(counted).cast("bigint")


def _covered(runs: Column) -> Column:
    """Words covered by the runs whose hash occurs again in the array of run hashes."""
    def again(sorted_runs: Column) -> Column:
        return F.filter(sorted_runs, lambda x, k: (
            F.coalesce(F.get(sorted_runs, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(sorted_runs, k + 1)["h"] == x["h"], F.lit(False))))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda x, k: F.least(F.lit(RUN), F.coalesce(F.get(places, k + 1) - x, F.lit(RUN))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    found = bind(F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), again)
    return bind(F.sort_array(F.transform(found, lambda x: x["i"])), covered)


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules.

    * punctuation: at most one word in five carries a run of marks such as ``!!`` or ``###``
    * navigation: at most one lone separator (``|``, ``>``, ``»``) to every five words, not
      counting those that start the line, as a bullet or a quotation mark does
    * boilerplate: no phrase of page furniture in a line of up to thirty words

    A line without words passes; there is nothing in it to judge.
    """
    n = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    marks = F.regexp_count(line, F.lit(r"[!?#$%&*=~_]{2,}"))
    listed = F.regexp_replace(line, r"^[\x20\x09-\x0D|>»›•]+(?=[^\x20\x09-\x0D|>»›•])", "")
    separators = F.regexp_count(listed, F.lit(r"(?<![^\x20\x09-\x0D])[|>»›•](?![^\x20\x09-\x0D])"))
    furniture = F.lower(line).rlike("|".join(BOILERPLATE))
    return (marks * 5 <= n) & (separators * 5 <= n) & ~((n <= 30) & furniture)


def judge(docs: DataFrame, text: str = "text", min_words: int = 10, max_repeated: int = 20,
          min_left: int = 50) -> DataFrame:
    """Add the counts, the verdict and the cleaned text to every row.

    New columns, in one struct named ``quality`` so that no input name can clash:
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``base_failed`` (under ``min_words`` words, or more than
    ``max_repeated`` percent of them repeated), ``kept`` (not failed, and at least
    ``min_left`` percent of the word characters survive the line rules) and ``text`` (the
    surviving lines).  A null or empty text has no words, so it fails and its cleaned
    text is empty.
    """
    def counts(body: Column, word: Column, good: Column) -> Column:
        full = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
        return F.struct(
            F.size(word).cast("bigint").alias("n_words"), _word_chars(body).alias("word_chars"),
            F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            bind(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_words(word).alias("n_repeat_words"), _word_chars(good).alias("left"), good.alias("text"))

    body = F.coalesce(F.col(text), F.lit(""))
    counted = bind(body, lambda b: bind(words(b), lambda w: bind(
        F.array_join(F.filter(F.split(b, "\n"), good_line), "\n"), lambda good: counts(b, w, good))))
    # Exploding the one-element array keeps the optimiser from repeating the work in every later use.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.explode(F.array(counted)).alias("q"))
    failed = (F.col("q.n_words") < min_words) | (100 * F.col("q.n_repeat_words") > max_repeated * F.col("q.n_words"))
    kept = ~failed & (100 * F.col("q.left") >= min_left * F.col("q.word_chars"))
    fields = [F.col(f"q.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "text")]
    return rows.select("row.*", F.struct(*fields, failed.alias("base_failed"), kept.alias("kept")).alias("quality"))


def _word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, GAP, "")).cast("bigint")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with the failing lines taken out of their text."""
    judged = judge(docs, text).where("quality.kept")
    return judged.withColumn(text, F.col("quality.text")).select(*[F.col(f"`{c}`") for c in docs.columns])
