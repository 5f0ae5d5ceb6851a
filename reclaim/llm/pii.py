"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns give the certain spans, which always stay.  Beside them, generators with
high recall propose overlapping candidates (addresses written with "at" and "dot",
numbers without a country code or with odd separators).  Boosted trees score a
candidate from its format and its surroundings, without the marks that the strict
patterns test, having learned from all candidates which of them are certain ones.
Each third of the candidates is held out in turn, and thresholds calibrated on the scores
that trees give to candidates they have not seen then select the further spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reclaim.llm.tokens import in_batches
from reclaim.sources.stages import Stages

KINDS = ("email", "ip", "card", "phone")
#: Scores are compared in steps of one part in this many.
SCORE_STEPS = 10_000
#: Share of held-out candidates at or above a threshold that must be certain ones.
PRECISION = 0.95

_LOCAL = r"[A-Za-z0-9._%+-]++@"
_LOCAL_HERE, _LOCAL_NEXT = re.compile(_LOCAL), re.compile(r"(?<![A-Za-z0-9._%+-])" + _LOCAL)
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_AT = re.compile(r"@|\s?[\[(]at[\])]\s?|\sat\s(?=[A-Za-z0-9-]{1,63}\sdot\s)", re.I)
_NAME = re.compile(r"[A-Za-z0-9._%+-]{1,64}$")
_HOST = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|\s?[\[(]dot[\])]\s?|\sdot\s)[A-Za-z0-9-]{1,63}){1,5}", re.I)
_NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[\x20()./-]{0,3}[0-9]){6,24}")
#: Words that announce each kind of data.
_HINTS = {"email": re.compile(r"mail|contact|write", re.I), "ip": re.compile(r"\bip\b|address|server|host", re.I),
          "card": re.compile(r"card|visa|credit|account", re.I), "phone": re.compile(r"phone|tel|call|mobil|fax", re.I)}


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Certain spans by kind and then place; ends are exclusive, in code points.

    The patterns are applied leftmost and without overlap; a match that fails its check
    (address parts over 255, too few or many digits, Luhn) is dropped and not retried.
    """
    found, at = [], 0
    # A local part starts after the last match or where its run of characters starts, so
    # that a long run without an @ is passed over once.
    while "@" in text and (m := _LOCAL_HERE.match(text, at) or _LOCAL_NEXT.search(text, at)):
        host = _DOMAIN.match(text, m.end())
        if host:
            found.append(("email", m.start(), host.end()))
        at = (host or m).end()
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
                found.append(("ip", *m.span()))
        for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
            for m in pattern.finditer(text):
                digits = "".join(_DIGIT.findall(m[0])) if m.end() - m.start() >= least else ""
                if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                    found.append((kind, *m.span()))
    return found


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Proposals of every kind, certain ones among them; they may overlap."""
    for m in _AT.finditer(text):
        low = max(0, m.start() - 64)
        name, host = _NAME.search(text[low:m.start()]), _HOST.match(text, m.end())
        if name and host:
            yield "email", low + name.start(), host.end()
    for m in _NUMBER.finditer(text) if _DIGIT.search(text) else ():
        groups = re.findall(r"[0-9]+", m[0])
        n = sum(map(len, groups))
        if len(groups) == 4 and m[0].count(".") == 3 and n <= 12:
            yield "ip", *m.span()
        if 12 <= n <= 19:
            yield "card", *m.span()
        if 7 <= n <= 15:
            yield "phone", *m.span()


def proposals(text: str, sure: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, bool]]:
    """The candidates that may be personal data, and whether each overlaps a certain span of its kind.

    Those that overlap only certain spans of another kind, or are part of a longer word or key, are left out.
    """
    for kind, a, b in candidates(text):
        over = {other for other, x, y in sure if x < b and a < y}
        if kind in over or not over and not (text[max(0, a - 1):a] + text[b:b + 1]).strip(".,-+()/").replace("_", "a").isalnum():
            yield kind, a, b, kind in over


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """The format of a candidate and its surroundings."""
    body, before = text[start:end], text[max(0, start - 40):start]
    groups = re.findall(r"[0-9]+", body)
    around = text[max(0, start - 1):start] + text[end:end + 1]
    return [float(x) for x in (
        KINDS.index(kind), len(body), len(groups), sum(map(len, groups)), max(map(len, groups), default=0),
        len(groups[-1]) if groups else 0, body.count("("), body.count("."), body.count("-"), body.count(" "), body.count("/"),
        sum(c.isalpha() for c in body), sum(c.isalnum() for c in around), bool(_HINTS[kind].search(before)),
        bool(_DIGIT.search(before)))]


def _spans(docs: DataFrame, text: str, key: str) -> DataFrame:
    """One row per input row: its key, certain spans, and candidates with their features."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    certain = pa.list_(pa.struct(span))
    loose = pa.list_(pa.struct([*span, ("certain", pa.bool_()), ("features", pa.list_(pa.float64()))]))

    def one(text: str) -> tuple[list, list]:
        sure = strict_spans(text)
        more = [(kind, a, b, hit, features(text, kind, a, b)) for kind, a, b, hit in proposals(text, sure)]
        return [dict(zip(("kind", "start", "end"), s)) for s in sure], [dict(zip(("kind", "start", "end", "certain", "features"), m)) for m in more]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [one(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array([f[0] for f in found], certain), pa.array([f[1] for f in found], loose)],
                                             ["key", "certain", "loose"])

    kind = rows.schema["key"].dataType.simpleString()
    fields = "kind: string, start: int, end: int"
    return rows.mapInArrow(run, f"key {kind}, certain array<struct<{fields}>>, loose array<struct<{fields}, certain: boolean, features: array<double>>>")


def _limits(scored: DataFrame) -> DataFrame:
    """Per kind the lowest ``score`` at or above which enough candidates are certain ones."""
    steps = scored.groupBy("kind", "score").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("right"))
    down = Window.partitionBy("kind").orderBy(F.col("score").desc())
    steps = steps.select("kind", "score", F.sum("n").over(down).alias("n"), F.sum("right").over(down).alias("right"))
    return steps.where(F.col("right") >= PRECISION * F.col("n")).groupBy("kind").agg(F.min("score").alias("least"))


def _select(proposed: DataFrame) -> DataFrame | None:
    """The uncertain candidates that boosted trees select; None where there is nothing to learn."""
    rows = proposed.select("row", "kind", "start", "end", F.col("certain").cast("double").alias("label"), array_to_vector("features").alias("features"),
                           F.pmod(F.xxhash64("row", "kind", "start"), F.lit(3)).alias("fold"))
    trees = GBTClassifier(maxIter=12, maxDepth=3, seed=1)
    score = F.floor(vector_to_array("probability")[1] * SCORE_STEPS).alias("score")
    scored = None
    for fold in range(3):
        learn = rows.where(F.col("fold") != fold)
        if learn.select("label").distinct().count() < 2:
            return None
        one = trees.fit(learn).transform(rows.where(F.col("fold") == fold)).select("row", "kind", "start", "end", "label", score)
        scored = one if scored is None else scored.unionByName(one)
    return scored.where("label = 0").join(F.broadcast(_limits(scored)), "kind").where("score >= least").select("row", "kind", "start", "end")


def find(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, spans) for every input row.

    ``spans`` is an array of (kind, start, end, certain), sorted by kind as in ``KINDS``
    and then by place.  Selected candidates do not overlap certain spans of their kind.  A
    null or empty text has no spans.
    """
    stages = Stages(docs.sparkSession, "personal-data")
    found = stages.keep(_spans(docs, text, key).withColumn("row", F.monotonically_increasing_id()), "spans")
    proposed = stages.keep(found.select("row", F.inline("loose")), "candidates")
    more = _select(proposed)
    span = lambda c, sure: F.transform(c, lambda s: F.struct(
        F.array_position(F.lit(list(KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"), F.lit(sure).alias("certain")))
    spans = span(F.col("certain"), True)
    if more is not None:
        extra = more.groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
        found = found.join(stages.keep(extra, "selected"), "row", "left")
        spans = F.when(F.col("more").isNull(), spans).otherwise(F.concat(spans, span(F.col("more"), False)))
    return found.select(F.col("key").alias(key), F.transform(F.sort_array(spans), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["certain"].alias("certain"))).alias("spans"))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
