"""Personal data in texts, found by patterns and by labelers whose reliability is learnt without labels.

Strict patterns give the base spans, which always count. Looser patterns give
candidates. Four labelers vote on every candidate: its form, a gazetteer (mail
domains, calling codes, card issuers, names of credentials), cue words before
it, and the characters around it. Expectation-maximisation over the votes of the
whole table estimates how reliable each labeler is, and a logistic classifier
trained on the resulting probabilities decides on candidates.

Votes are counted per pattern of votes. There are at most ``MAX_PATTERNS`` such
patterns whatever the size of the table, and only these counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
LABELERS = ("form", "gazetteer", "cue", "edges")
LENGTHS = 6
MAX_PATTERNS = len(KINDS) * 3 ** len(LABELERS) * LENGTHS

# Possessive forms of the patterns match the same texts in linear time. A match may begin where a run
# begins or where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BARE_PHONE = r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Za-z]{24,}+"

PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
MAIL_DOMAINS = r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu)$"
CALLING_CODES = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))"
RESERVED_ADDRESSES = r"^(?:0|10|127|192\.168|169\.254|22[4-9]|23[0-9]|24[0-9]|25[0-5])\."
CREDENTIALS = r"(?i)(?:token|secret|password|passwd|api.?key|access.?key|auth)\W*$"
#: Code points in the blocks from which pieces of a text are cut.
BLOCK = 1024
FAR = (1 << 31) - 1
CUES = {"email": "mail|contact|write", "ip": r"\bip\b|host|server|address", "card": "card|visa|credit|iban|account",
        "phone": "phone|tel|call|mobile|fax", "secret": r"[=:]\s*[\"']?$"}


def _running(values: Column, joined: Callable[[Column, Column], Column] = lambda a, b: a + b) -> Column:
    """Sums of the first 1, 2, ... values, or what else ``joined`` makes of them and 0.

    They are taken in blocks, so that long arrays take almost linear time.
    """
    def sums(items: Column, of) -> Column:
        start = F.array(F.lit(0))
        return F.aggregate(items, start, lambda acc, x: F.concat(acc, F.array(joined(F.element_at(acc, -1), of(x)))))

    size = 256
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")),
                         lambda i: sums(F.slice(values, i * size + 1, size), lambda x: x))
    # One-element arrays bind what is used twice, so that it is computed once.
    bound = F.transform(F.array(blocks), lambda b: F.struct(b.alias("b"), sums(b, lambda x: F.element_at(x, -1)).alias("t")))
    return F.flatten(F.flatten(F.transform(bound, lambda x: F.transform(
        x["b"], lambda block, i: F.transform(F.slice(block, F.lit(2), F.size(block)), lambda v: joined(v, F.get(x["t"], i)))))))


def _matches(text: Column, pattern: str, likely: Column) -> Column:
    """Leftmost non-overlapping matches with their place in code points and the text around them."""
    both = F.array(F.struct(F.split(text, pattern, -1).alias("gaps"),
                            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")))

    def placed(x: Column) -> Column:
        lengths = F.transform(x["found"], lambda m, i: F.length(m) + F.length(F.get(x["gaps"], i)))
        ends = F.array(_running(lengths))
        return F.flatten(F.transform(ends, lambda e: F.transform(x["found"], lambda m, i: F.struct(
            (F.get(e, i) - F.length(m)).alias("start"), F.get(e, i).alias("end"), m.alias("found"),
            F.right(F.get(x["gaps"], i), F.lit(24)).alias("before"), F.left(F.get(x["gaps"], i + 1), F.lit(1)).alias("after")))))

    some = F.filter(both, lambda x: F.size(x["found"]) > 0)
    nothing = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")
    return F.when(likely, F.flatten(F.transform(some, placed))).otherwise(nothing)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _base_form(kind: str, found: Column) -> Column:
    digits = _digits(found)
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return found.rlike(rf"^{PART}(?:\.{PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return found.startswith("+") & F.length(digits).between(10, 15)
    return F.lit(False)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _judged(kind: str, matches: Column) -> Column:
    """Matches as spans: place, kind, whether they are base spans, and the labelers' votes."""
    def span(m: Column) -> Column:
        found, before = m["found"], m["before"]
        base = _base_form(kind, found)
        form = {"secret": found.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$") & F.length(found).isin(32, 40, 64)}.get(kind, base)
        listed = {"email": found.rlike(MAIL_DOMAINS), "ip": ~found.rlike(RESERVED_ADDRESSES),
                  "card": _digits(found).rlike(CARD_ISSUERS), "phone": found.rlike(CALLING_CODES),
                  "secret": before.rlike(CREDENTIALS)}[kind]
        joined = before.rlike("[0-9A-Za-z]$") | m["after"].rlike("^[0-9A-Za-z]")
        return F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), base.alias("base"),
            _vote(form, ~form).alias("form"), _vote(listed, ~listed).alias("gazetteer"),
            _vote(before.rlike(f"(?i){CUES[kind]}"), F.lit(False)).alias("cue"), _vote(~joined, joined).alias("edges"),
            F.least(F.floor(F.length(found) / 8), F.lit(LENGTHS - 1)).cast("int").alias("length"))

    return F.transform(matches, span)


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_candidates``: base spans and looser matches with their votes. A null text has none."""
    value = F.coalesce(F.col(text), F.lit(""))
    digits = F.col("_digits")
    found = {"email": _matches(value, EMAIL, F.instr(value, "@") > 0), "ip": _matches(value, ADDRESS, digits),
             "card": F.filter(_matches(value, CARD, digits), lambda m: F.length(_digits(m["found"])).between(13, 19)),
             "phone": F.concat(_matches(value, PHONE, F.instr(value, "+") > 0), _matches(value, BARE_PHONE, digits)),
             "secret": F.filter(_matches(value, SECRET, digits),
                                lambda m: m["found"].rlike("[0-9]") & m["found"].rlike("[A-Za-z]"))}
    rows = docs.withColumn("_digits", value.rlike("[0-9]{2}|[0-9][^0-9][0-9]"))
    return rows.withColumn("_candidates", F.concat(*[_judged(kind, each) for kind, each in found.items()])).drop("_digits")


def estimate_reliabilities(patterns: list[tuple], rounds: int = 50) -> list[float]:
    """The probability that each pattern of (kind, votes..., length, count) is personal data.

    Starts from labelers that are right more often than not, which tells the
    two classes apart, and keeps a little of that belief as a prior.
    """
    k = len(LABELERS)
    prior = {(1, v): w for v, w in ((1, 8.0), (0, 4.0), (-1, 2.0))} | {(0, v): w for v, w in ((1, 2.0), (0, 4.0), (-1, 8.0))}
    chance = [{key: w / 14 for key, w in prior.items()} for _ in range(k)]
    share = dict.fromkeys(range(len(KINDS)), 0.5)
    found = []
    for _ in range(rounds):
        found = []
        for row in patterns:
            yes, no = share[row[0]], 1 - share[row[0]]
            for j in range(k):
                yes *= chance[j][1, row[1 + j]]
                no *= chance[j][0, row[1 + j]]
            found.append(yes / (yes + no))
        for j in range(k):
            sums = dict(prior)
            for row, p in zip(patterns, found):
                sums[1, row[1 + j]] += p * row[-1]
                sums[0, row[1 + j]] += (1 - p) * row[-1]
            totals = {y: sum(w for (z, _), w in sums.items() if z == y) for y in (0, 1)}
            chance[j] = {(y, v): w / totals[y] for (y, v), w in sums.items()}
        for kind in share:
            rows = [(p, row[-1]) for row, p in zip(patterns, found) if row[0] == kind]
            share[kind] = (1 + sum(p * n for p, n in rows)) / (2 + sum(n for _, n in rows))
    return found


def _features(row: tuple) -> list[float]:
    kind, *votes, length = row
    return [1.0, *map(float, votes), *(float(kind == i) for i in range(1, len(KINDS))), float(length)]


def train_classifier(patterns: list[tuple], probabilities: list[float], rounds: int = 300) -> list[float]:
    """Weights of a logistic classifier that reproduces the probabilities, by gradient steps over the patterns."""
    rows = [(_features(row[:-1]), p, math.log1p(row[-1])) for row, p in zip(patterns, probabilities)]
    weights = [0.0] * len(_features((0,) * (len(LABELERS) + 2)))
    total = sum(n for _, _, n in rows) or 1.0
    for _ in range(rounds):
        step = [-0.001 * w for w in weights]
        for x, p, n in rows:
            score = sum(w * v for w, v in zip(weights, x))
            error = n / total * (p - 1 / (1 + math.exp(-max(-30.0, min(30.0, score)))))
            for i, v in enumerate(x):
                step[i] += error * v
        weights = [w + s for w, s in zip(weights, step)]
    return weights


def fit_labelers(docs: DataFrame) -> list[float]:
    """Classifier weights from the votes on every candidate of ``docs``; without candidates, weights that reject all."""
    columns = ["kind", *LABELERS, "length"]
    votes = with_candidates(docs.select("text")).select(F.explode("_candidates").alias("c")).select("c.*")
    patterns = [tuple(row) for row in votes.groupBy(*columns).count().orderBy(*columns).collect()]
    return train_classifier(patterns, estimate_reliabilities(patterns)) if patterns else [-1.0] + [0.0] * (len(LABELERS) + len(KINDS))


def find_spans(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of (start, kind, end), in code points, end exclusive, by start.

    ``base`` has the strict matches and ``spans`` also what the classifier adds
    beside them. A null or empty text has neither. Other columns stay; ones
    named ``base`` or ``spans`` are replaced. Time grows with the length of a
    text and the number of its spans, not with their square.
    """
    def accepted(c: Column) -> Column:
        values = [F.lit(1.0), *(c[name] for name in LABELERS),
                  *((c["kind"] == i).cast("int") for i in range(1, len(KINDS))), c["length"]]
        return sum((F.lit(w) * v for w, v in zip(weights, values)), F.lit(0.0)) > 0

    def places(spans: Column, *more: str) -> Column:
        return F.transform(spans, lambda c: F.struct(*[c[name].alias(name) for name in ("start", "kind", "end", *more)]))

    def beside_base(x: Column) -> Column:
        """Base spans, and others that end before the next base span starts and start after all before it end."""
        return F.filter(x["all"], lambda c, i: c["base"] | (F.get(x["ended"], i) <= c["start"]) & (
            FAR - F.get(x["coming"], F.size(x["all"]) - 1 - i) >= c["end"]))

    rows = with_candidates(docs.drop("base", "spans"))
    rows = rows.withColumn("base", F.array_sort(places(F.filter("_candidates", lambda c: c["base"]))))
    found = F.array_sort(places(F.filter("_candidates", lambda c: c["base"] | accepted(c)), "base"))
    # One-element arrays bind what is used several times; without a span beside the base there is nothing to compare.
    more = F.filter(F.array(found), lambda all: F.size(all) > F.size("base"))
    swept = F.transform(more, lambda all: F.struct(
        all.alias("all"), _running(F.transform(all, lambda c: F.when(c["base"], c["end"]).otherwise(0)), F.greatest).alias("ended"),
        _running(F.transform(F.reverse(all), lambda c: F.when(c["base"], FAR - c["start"]).otherwise(0)), F.greatest).alias("coming")))
    spans = F.get(F.transform(swept, lambda x: places(beside_base(x))), F.lit(0))
    return rows.withColumn("spans", F.coalesce(spans, "base")).drop("_candidates")


def spans_text(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first names the gap."""
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        """Code points ``start`` to ``end``, looked for only in the blocks that hold them."""
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, start - first * BLOCK + 1, end - start)

    def masked(x: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            at = F.when(i > 0, F.get(x["ends"], F.greatest(i - 1, F.lit(0)))).otherwise(0)
            return F.when(s["start"] >= at, F.concat(cut(x["blocks"], at, s["start"]), F.get(names, s["kind"]))).otherwise("")

        rest = cut(x["blocks"], F.element_at(x["ends"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(x["spans"], step), ""), rest)

    some = F.filter(F.array(spans), lambda s: F.size(s) > 0)
    bound = F.transform(some, lambda s: F.struct(
        s.alias("spans"), _running(F.transform(s, lambda c: c["end"]), F.greatest).alias("ends"),
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0)).alias("blocks")))
    return F.coalesce(F.get(F.transform(bound, masked), F.lit(0)), text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; every row stays, and a null text stays null."""
    columns = docs.columns
    found = find_spans(docs, fit_labelers(docs)).withColumn("text", mask_spans(F.col("text"), F.col("spans")))
    return found.select(*columns)
