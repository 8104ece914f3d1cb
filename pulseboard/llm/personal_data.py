"""Personal data in texts: fixed patterns, and a span classifier learned from weak labels.

Emails, IP addresses, payment cards and phone numbers have patterns that decide alone.
Identifiers (keys, tokens, document numbers) have none. For these, labelers of three
kinds vote on every long word with a digit, on numbers in groups, and on what follows a
field name, also if it is short or holds punctuation: regular expressions on its form, a
gazetteer of field names, and the characters before it. Expectation maximisation
estimates how far each labeler can be trusted and how likely each span is personal,
and a naive Bayes classifier on the span's form learns from these chances. It then
decides, also where no labeler has voted.

All work on texts is column expressions. Only counts of vote and feature patterns, a
few thousand at most, come to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A match never starts inside a run that an earlier start has already tried, which keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters before an identifier that its labelers see.
CONTEXT = 24

#: Field names that announce an identifier, and words that announce a plain number.
FIELDS = "token|secret|password|passwd|pwd|key|api|auth|bearer|credential|session|passport|iban|ssn|account|licen[cs]e|customer"
PLAIN = "version|release|page|chapter|section|figure|table|year|isbn|build|item|order"

#: An unbroken run of 8 characters with a digit, whose form tells much by itself.
UNBROKEN = r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{8,}+"
#: An international account number in groups of four.
ACCOUNT = r"(?<![A-Za-z0-9_])[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}(?![A-Za-z0-9_])){2,7}+(?:\x20[A-Z0-9]{1,3}(?![A-Za-z0-9_]))?+"
#: What may be an identifier: account numbers and digits in groups, values of fields, and words of 8 characters with a digit, hyphens apart.
IDENTIFIER = r"(?<![A-Za-z0-9_])(?=[!-~])(?:%s)" % "|".join(
    [
        ACCOUNT,
        r"(?=[0-9])(?<![.,-])(?=(?:\x20?[0-9]){8})[0-9]{2,7}+(?:\x20[0-9]{2,7}+(?![A-Za-z0-9_])){1,8}+",
        rf"(?<=[=:\x20\"'])(?<=[=:][\x20\"']{{0,3}})(?<=(?i:{FIELDS})[\"']?\x20{{0,2}}[=:]\x20{{0,2}}[\"']?)(?=[A-Za-z._/-]*+(?:[0-9@#$%^&*+=~]|[!?]++[A-Za-z0-9]))"
        r"(?:[A-Za-z0-9_!@#$%^*+=?~]|[./|:-](?=[A-Za-z0-9_!@#$%^*+=?~])|&(?![A-Za-z_]{1,20}=)){4,}+",
        r"(?<![A-Za-z0-9_]-)(?=[A-Za-z_]*+(?:-[A-Za-z_]++)*+-?[0-9])(?=(?:-?[A-Za-z0-9_]){8})[A-Za-z0-9_]++(?:-[A-Za-z0-9_]++)*+",
    ]
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda x: x.cast("double") <= 255)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """Each match with its place: array of (start, end, value, before), in code points, `end` exclusive.

    `before` is what lies between the match before it and this one."""

    def placed(parts: Column) -> Column:
        found, gaps = parts["found"], parts["gaps"]
        place = F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1),
            F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda s, i: F.struct(
                (s["at"] + F.length(F.get(gaps, i)) + F.length(F.get(found, i))).alias("at"),
                F.concat(s["starts"], F.array(s["at"] + F.length(F.get(gaps, i)))).alias("starts"),
            ),
        )["starts"]
        row = lambda start, value: F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))
        with_value = F.zip_with(place, found, row)
        return F.zip_with(with_value, F.slice(gaps, 1, F.size(found)), lambda m, gap: m.withField("before", F.right(gap, F.lit(CONTEXT))))

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    # One element to transform, so that the text is searched once for all that reads the matches.
    return F.flatten(F.transform(F.filter(F.array(parts), lambda p: F.size(p["found"]) > 0), placed))


def base_spans(text: Column) -> Column:
    """Array of (kind, start, end) of all valid matches of the four patterns, by kind and start."""

    def of(kind: str, pattern: str) -> Column:
        valid = F.filter(matches(text, pattern), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    return F.concat(*[of(kind, pattern) for kind, pattern in PATTERNS.items()])


def _announced(before: Column) -> Column:
    return F.when(before.rlike(rf"(?<![a-z])(?:{FIELDS})[^a-z]*$"), 1).when(before.rlike(rf"(?<![a-z])(?:{PLAIN})[^a-z]*$"), 0).otherwise(-1)


def votes(span: Column) -> list[Column]:
    """What each labeler says of an identifier candidate: 1 personal, 0 not, -1 nothing."""
    value, before = span["value"], F.lower(span["before"])
    one = lambda yes, no: F.when(yes, 1).when(no, 0).otherwise(-1)
    return [
        one(value.rlike(f"^(?:[0-9a-f]{{32,}}|[0-9A-F]{{32,}}|{ACCOUNT})$"), value.rlike("^[0-9 -]+$")),
        one(value.rlike("[A-Za-z].*[0-9].*[A-Za-z].*[0-9]"), value.rlike("^[A-Za-z_]+[0-9]{1,4}$")),
        _announced(before),
        one(before.rlike("[=:]\\s*[\"']?$"), before.rlike("[a-z,.]\\s$")),
    ]


def features(span: Column) -> list[Column]:
    """The form of a candidate and what announces it, each as a small number from 0; -1 says nothing.

    Short and grouped values look like any number, so only an account number's form or the name before them counts."""
    value = span["value"]
    share = F.length(_digits(value)) / F.length(value)
    unbroken = value.rlike(UNBROKEN)
    form = [
        F.least(F.length(value) / 8, F.lit(6)).cast("int"),
        (share * 4).cast("int"),
        value.rlike("[a-z]").cast("int") + 2 * value.rlike("[A-Z]").cast("int"),
        span["before"].rlike("[\"'=:]$").cast("int"),
    ]
    announced = F.when(unbroken, 0).when(value.rlike(ACCOUNT), 4).otherwise(_announced(F.lower(span["before"])) + 2)
    return [*(F.when(unbroken, x).otherwise(-1) for x in form), announced]


class Pattern(NamedTuple):
    votes: tuple[int, ...]
    features: tuple[int, ...]
    count: int


def chances(patterns: list[Pattern], rounds: int = 50) -> list[float]:
    """By expectation maximisation, the chance that spans with each vote pattern are personal.

    Starts from the majority of votes; without a vote, a span counts half."""
    chance = [(sum(v == 1 for v in p.votes) + 0.5) / (sum(v >= 0 for v in p.votes) + 1) for p in patterns]
    for _ in range(rounds):
        prior = (sum(c * p.count for c, p in zip(chance, patterns, strict=True)) + 1) / (sum(p.count for p in patterns) + 2)
        seen: dict[tuple[int, int, int], float] = defaultdict(lambda: 1.0)
        for c, p in zip(chance, patterns, strict=True):
            for labeler, vote in enumerate(p.votes):
                seen[labeler, vote, 1] += c * p.count
                seen[labeler, vote, 0] += (1 - c) * p.count
        total = {(labeler, truth): sum(seen[labeler, v, truth] for v in (-1, 0, 1)) for labeler in range(len(patterns[0].votes) if patterns else 0) for truth in (0, 1)}
        chance = []
        for p in patterns:
            odds = math.log(prior / (1 - prior))
            for labeler, vote in enumerate(p.votes):
                if vote >= 0:  # silence says nothing
                    odds += math.log(seen[labeler, vote, 1] / total[labeler, 1]) - math.log(seen[labeler, vote, 0] / total[labeler, 0])
            chance.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return chance


class SpanClassifier(NamedTuple):
    """Log-odds for each value of each feature; a candidate is personal if they add up to more than 0."""

    bias: float
    weights: tuple[dict[int, float], ...]

    def accepts(self, span: Column) -> Column:
        score = F.lit(self.bias)
        for feature, weights in zip(features(span), self.weights, strict=True):
            cases = F
            for value, weight in weights.items():
                cases = cases.when(feature == value, weight)
            score += cases.otherwise(0.0) if weights else 0.0
        return score > 0


def trained(documents: DataFrame) -> SpanClassifier | None:
    """Learns from all identifier candidates of all texts; None if there are none."""
    spans = documents.select(F.explode(matches(F.col("text"), IDENTIFIER)).alias("span"))
    of = F.col("span")
    patterns = spans.groupBy(F.array(*votes(of)).alias("votes"), F.array(*features(of)).alias("features")).count()
    found = [Pattern(tuple(r["votes"]), tuple(r["features"]), r["count"]) for r in patterns.orderBy("votes", "features").collect()]
    if not found:
        return None
    seen: list[dict[int, list[float]]] = [defaultdict(lambda: [1.0, 1.0]) for _ in found[0].features]
    total = [1.0, 1.0]
    telling = [[1.0, 1.0] for _ in seen]
    for chance, pattern in zip(chances(found), found, strict=True):
        for truth, part in ((1, chance), (0, 1 - chance)):
            total[truth] += part * pattern.count
            for feature, value in enumerate(pattern.features):
                if value >= 0:
                    seen[feature][value][truth] += part * pattern.count
                    telling[feature][truth] += part * pattern.count
    odds = [math.log(n[1] / n[0]) for n in telling]
    return SpanClassifier(math.log(total[1] / total[0]), tuple({v: math.log(n[1] / n[0]) - o for v, n in sorted(x.items())} for x, o in zip(seen, odds, strict=True)))


def with_spans(documents: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """The table with two more columns, arrays of (kind, start, end): base_spans and spans.

    `spans` has the base spans, and then those of kind `id` that the classifier accepts and
    that no base span touches. A null text has no spans. Without a classifier, one is
    trained on the same table."""
    text = F.coalesce("text", F.lit(""))
    classifier = classifier or trained(documents)
    table = documents.withColumn("base_spans", base_spans(text))
    if classifier is None:
        return table.withColumn("spans", F.col("base_spans"))
    free = lambda m: ~F.exists("base_spans", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))
    added = F.filter(matches(text, IDENTIFIER), lambda m: classifier.accepts(m) & free(m))
    return table.withColumn("spans", F.concat("base_spans", F.transform(added, lambda m: F.struct(F.lit("id").alias("kind"), m["start"].alias("start"), m["end"].alias("end")))))


def spelled(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets. Of spans that overlap, the first names the whole."""

    def joined(state: Column, span: Column) -> Column:
        last = F.element_at(state, -1)
        longer = F.struct(last["kind"].alias("kind"), last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        overlaps = (F.size(state) > 0) & (span["start"] < F.get(state, F.size(state) - 1)["end"])
        return F.when(overlaps, F.concat(F.slice(state, 1, F.greatest(F.size(state) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(state, F.array(span)))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    ordered = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    apart = F.aggregate(ordered, F.array().cast("array<struct<kind:string,start:int,end:int>>"), joined)

    def replaced(found: Column) -> Column:
        until = lambda i: F.when(i == 0, 0).otherwise(F.get(found, F.greatest(i - 1, F.lit(0)))["end"])
        parts = F.transform(found, lambda s, i: F.concat(F.substring(text, until(i) + 1, s["start"] - until(i)), F.lit("<"), s["kind"], F.lit(">")))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.get(found, F.size(found) - 1)["end"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.get(F.transform(F.array(apart), replaced), 0)).otherwise(text)
