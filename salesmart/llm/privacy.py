"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the base spans.  Looser patterns add candidates, on which
four labelers vote: the strict format, a gazetteer, the words before the span
and its grouping.  How far each can be trusted follows from how they agree over
the whole corpus, and a span classifier learned from that decides which
candidates join the base spans.  All work on texts is column expressions.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: A candidate joins the base spans from this probability.
LEAST_PROBABILITY = 0.9
#: Characters before a span that count as its context.
CONTEXT = 40

#: The strict patterns.  Possessive loops and the look behind keep the search
#: linear on long runs; they match what plain greedy loops match.
_MAILBOX = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Further candidates: spelled-out addresses and phone numbers without a plus.
_AT, _DOT = r"\x20?[\[(]at[\])]\x20?", r"(?:\.|\x20?[\[(]dot[\])]\x20?)"
LOOSE = {
    "email": rf"(?<!{_MAILBOX}){_MAILBOX}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])",
}
#: What a text must hold before a pattern is tried.
_NEEDS = {
    ("email", True): "contains(text, '@')", ("ip", True): "digit", ("card", True): "digit",
    ("phone", True): "contains(text, '+')", ("email", False): "contains(text, 'at)') or contains(text, 'at]')", ("phone", False): "digit",
}
#: Common top-level domains, first digits of card issuers, calling codes and
#: North American numbers without one, and IPv4 ranges that name no single host
#: on the net.
KNOWN = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|uk|us|ca|au|ch|at|be|pl|br|jp|in)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]\.|2[3-9][0-9]\.)",
    "card": r"^(3[47]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^(\+(1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9][0-8][0-9]\)?[\x20.-][2-9][0-9]{2}[\x20.-][0-9]{4}$)",
}
#: Words that announce a span of the kind.
ANNOUNCED = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|correo|courriel)\b",
    "ip": r"(?i)\b(ip|host|server|address|client|adresse)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|call|tel|fax|mobile|telefon|téléphone|teléfono)\b",
}
#: Words that announce some other number.
OTHERWISE = r"(?i)\b(version|order|invoice|isbn|serial|token|hash|part|model)\b"
#: Usual groupings of the characters.
GROUPED = {
    "email": r"^[A-Za-z0-9]",
    "ip": r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$",
    "card": r"^([0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{4}([\x20-])[0-9]{6}\3[0-9]{5})$",
    "phone": r"^(\+[0-9]{1,3}[\x20.-]?)?(\([0-9]+\)|[0-9]+)([\x20.-][0-9]+)+$",
}

_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _spans(kind: str, pattern: str, needs: str) -> Column:
    """All matches of a pattern with their places in code points.  Spark gives
    the matches and the pieces between them; their lengths add up to places."""
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""
        if({needs}, aggregate(
            arrays_zip(split(text, '{quoted}', -1), regexp_extract_all(text, '{quoted}', 0)),
            named_struct('at', 0, 'found', cast(array() as {_SPAN})),
            (s, x) -> named_struct(
                'at', s.at + length(x.`0`) + coalesce(length(x.`1`), 0),
                'found', if(x.`1` is null, s.found, concat(s.found, cast(array(named_struct(
                    'kind', '{kind}', 'start', s.at + length(x.`0`),
                    'end', s.at + length(x.`0`) + length(x.`1`), 'value', x.`1`)) as {_SPAN})))),
            s -> s.found), cast(array() as {_SPAN}))""")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """From the right, every second digit doubles; the digit sum ends in 0."""
    digits = F.reverse(_digits(value))

    def added(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), added) % 10 == 0


def is_strict(span: Column) -> Column:
    """The checks on a match of a strict pattern: IP parts of at most 255, 13
    to 19 digits and the check digit of cards, 9 to 15 digits of phones."""
    value, digits = span["value"], F.length(_digits(span["value"]))
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (
        F.when(span["kind"] == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(span["kind"] == "card", F.when(digits.between(13, 19), _luhn(value)).otherwise(False))
        .when(span["kind"] == "phone", digits.between(9, 15))
        .otherwise(True)
    )


def _by_kind(kind: Column, patterns: dict[str, str], value: Column) -> Column:
    found = F.lit(False)
    for k, pattern in patterns.items():
        found = F.when(kind == k, value.rlike(pattern)).otherwise(found)
    return found


def _labelled(span: Column, strict: Column, text: Column) -> Column:
    """The kind and all votes on a span as one number: a digit for the kind,
    then votes of 0 (other), 1 (personal) or 2 (abstains), then whether letters
    or digits touch the span on either side.  Where ``strict`` is null, the
    strict format abstains."""
    start, end, kind, value = span["start"], span["end"], span["kind"], span["value"]
    before = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
    after = F.substring(text, end + 1, F.lit(1))
    vote = lambda yes: F.when(yes, 1).otherwise(0)
    votes = [
        F.when(strict, 1).when(~strict, 0).otherwise(2),
        vote(_by_kind(kind, KNOWN, value)),
        F.when(_by_kind(kind, ANNOUNCED, before), 1).when(before.rlike(OTHERWISE), 0).otherwise(2),
        vote(_by_kind(kind, GROUPED, value)),
        vote(before.rlike("[A-Za-z0-9]$") | after.rlike("^[A-Za-z0-9]")),
    ]
    code = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int") - 1
    for v in votes:
        code = code * 3 + v
    return code


def _unpack(code: int) -> tuple[int, ...]:
    """Kind, the four votes and the touching flag of a labelled span."""
    out = []
    for _ in range(5):
        code, digit = divmod(code, 3)
        out.append(digit)
    return (code, *reversed(out))


def candidates(docs: DataFrame, text_column: str) -> DataFrame:
    """``docs`` as a struct ``doc`` with its text, the ``base`` spans, and all
    other candidates with their labels in ``more`` and those of base spans in
    ``seen``."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    rows = rows.withColumn("digit", F.col("text").rlike("[0-9]"))
    raw = [_spans(k, STRICT[k], _NEEDS[k, True]) for k in KINDS]
    loose = [_spans(k, p, _NEEDS[k, False]) for k, p in LOOSE.items()]
    rows = rows.select("doc", "text", F.concat(*raw).alias("raw"), F.concat(*loose).alias("loose"))
    marked = F.transform("raw", lambda s: F.struct(s.alias("span"), is_strict(s).alias("strict")))
    rows = rows.select("doc", "text", "loose", marked.alias("marked"))
    text = F.col("text")
    label = lambda s, strict: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _labelled(s, strict, text).alias("code")
    )
    rows = rows.select(
        "doc",
        F.transform(F.filter("marked", lambda m: m["strict"]), lambda m: label(m["span"], F.lit(True))).alias("base"),
        F.concat(
            F.transform(F.filter("marked", lambda m: ~m["strict"]), lambda m: label(m["span"], F.lit(False))),
            F.transform("loose", lambda s: label(s, F.lit(None).cast("boolean"))),
        ).alias("more"),
    )
    # A candidate that a base span already covers adds nothing.
    free = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return rows.select("doc", "base", free.alias("more"))


def span_probabilities(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """Expectation-maximisation over the counts of labels, kind by kind: the
    probability that spans with these votes are personal data."""
    found: dict[int, float] = {}
    for kind in range(len(KINDS)):
        own = {c: n for c, n in counts.items() if _unpack(c)[0] == kind}
        right = [[0.25, 0.75] for _ in range(4)]  # of a vote for personal data, by class
        prior = 0.5
        for _ in range(rounds if own else 0):
            sums = [[[1.0, 1.0], [1.0, 1.0]] for _ in range(4)]
            total = [1.0, 1.0]
            for code, n in own.items():
                weight = [1 - prior, prior]
                votes = _unpack(code)[1:5]
                for i, vote in enumerate(votes):
                    if vote < 2:
                        weight = [w * (p if vote else 1 - p) for w, p in zip(weight, right[i], strict=True)]
                found[code] = weight[1] / (weight[0] + weight[1])
                for of, share in enumerate((1 - found[code], found[code])):
                    total[of] += n * share
                    for i, vote in enumerate(votes):
                        if vote < 2:
                            sums[i][of][vote] += n * share
            prior = total[1] / sum(total)
            right = [[s[1] / (s[0] + s[1]) for s in both] for both in sums]
    return found


def train_span_classifier(counts: dict[int, int], steps: int = 300, rate: float = 0.5) -> dict[int, float]:
    """Logistic regression on those probabilities.  Its features are the votes
    by kind and whether letters or digits touch the span, so all spans with one
    label get one answer; the result has it for every possible label."""

    def features(code: int) -> list[tuple]:
        kind, *votes, touched = _unpack(code)
        return [(kind,), (kind, "touched", touched), *((kind, i, v) for i, v in enumerate(votes)), *((i, v) for i, v in enumerate(votes))]

    weights: dict[tuple, float] = defaultdict(float)
    answer = lambda code: 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(weights[f] for f in features(code))))))
    target = span_probabilities(counts)
    scale = sum(math.log1p(n) for n in counts.values()) or 1.0
    for _ in range(steps):
        errors = {code: (answer(code) - target[code]) * math.log1p(n) / scale for code, n in counts.items()}
        for code, error in errors.items():
            for f in features(code):
                weights[f] -= rate * error
    votes = itertools.product(range(len(KINDS)), *[range(3)] * 4, range(2))
    codes = [((((k * 3 + a) * 3 + b) * 3 + c) * 3 + d) * 3 + t for k, a, b, c, d, t in votes]
    return {code: answer(code) for code in codes}


def personal_data(docs: DataFrame, text_column: str = "text", least: float = LEAST_PROBABILITY) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with two lists of ``kind``,
    ``start`` and ``end`` (code points, end exclusive): ``base``, the strict
    spans, and ``spans``, these and the accepted candidates.  Both are in the
    order of kinds, then places.

    Null and empty texts have no span.  Spans of different kinds may overlap.
    The classifier learns from the counts of labels over all texts, of which
    there are at most a thousand different ones; without any span it accepts
    none.
    """
    found = candidates(docs, text_column)
    labels = found.select(F.explode(F.concat("base.code", "more.code")).alias("code")).groupBy("code").count()
    counts = {r["code"]: r["count"] for r in labels.collect()}
    accepted = [code for code, p in train_span_classifier(counts).items() if p >= least] if counts else []
    place = lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")
    )
    in_order = lambda spans: F.transform(
        F.array_sort(F.array_distinct(F.transform(spans, place))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    more = F.filter("more", lambda s: s["code"].isin(accepted)) if accepted else F.slice("more", 1, 0)
    return found.select("doc", in_order(F.col("base")).alias("base"), in_order(F.concat("base", more)).alias("spans"))


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
