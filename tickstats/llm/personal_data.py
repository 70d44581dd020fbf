"""Finding personal data in text, by patterns and by a classifier that labels itself.

Fixed patterns find what is written by the book. Looser patterns propose spans.
Four simple labelers vote on each of these, expectation-maximisation estimates from
the votes how reliable each labeler is, and a classifier of the span's shape and
surroundings learns from the probabilities that follow. It then judges the looser
patterns' spans in what the fixed ones leave.

Everything runs on Spark's own functions. Patterns don't go back over long runs
that they have matched, so such runs cost linear time.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.functions.once import with_columns_once
from tickstats.operators.sizing import materialize

KINDS = ("email", "ip", "card", "phone")
#: What is reported in any case, leftmost first.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Other ways to write the same, which the labelers judge.
LOOSE = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+(?:\x20?@\x20?|\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![\w.:])(?:[0-9]{1,3}+(?:\[?\.\]?[0-9]{1,3}+){3}|[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{1,4}+){7})(?![\w:]|\.[0-9])",
    "card": r"(?<![\w.-])(?:3[47][0-9]{2}[\x20.-]?[0-9]{6}[\x20.-]?[0-9]{5}|(?:[0-9]{4}[\x20._/-]{0,3}){3}[0-9]{4})(?![\w-])",
    "phone": r"(?<![\w.-])(?:\+[0-9]{1,3}[\x20.-]?|00[0-9]{1,3}[\x20.-])?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![\w-]|\x20[0-9]{4}(?![0-9.]))",
}
#: The strict form, once separators and spelled-out signs are undone.
FORM = {
    "email": r"^[A-Za-z0-9_%+-]+(?:\.[A-Za-z0-9_%+-]+)*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,4}$",
    "ip": r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$|:",
    "card": r"^[0-9]{13,19}$",
    "phone": r"^(?:\+|00)[1-9][0-9()]{7,15}$|^\([0-9]{3}\)[0-9]{7}$",
}
#: Beginnings or ends that public registers list: top-level domains, address
#: blocks that hosts use, ranges of card issuers, calling codes.
LISTED = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|pl|ch|at|be|se|us|ca|au|jp|cn|in|br)$",
    "ip": r"^(?!0|127\.|22[4-9]|2[3-5][0-9])[0-9]+\.|^(?:2[0-9a-f]{3}|f[cde][0-9a-f]{2}):",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    "phone": r"^(?:\+|00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})|^\([2-9]",
}
#: Words before a span that announce its kind, and words that announce another number.
CUE = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|correo|courriel|kontakt)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|client|login|from|dirección|adresse)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|paid|tarjeta|carte|karte)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|teléfono|téléphone|telefon|handy)\b",
}
OTHER = r"(?i)\b(?:order|invoice|version|isbn|serial|item|ticket|part|model|ref|id|no|page|section|total)\b[.:#\x20]*$"
#: Chance of a vote for a span that is personal data and for one that isn't, as
#: assumed before any vote is seen: form, register, cue, surroundings.
ASSUMED = ((0.95, 0.1), (0.9, 0.4), (0.95, 0.2), (0.9, 0.6))
#: How many spans these assumptions, or an unseen feature, count for.
ASSUMED_WEIGHT, UNSEEN_WEIGHT = 50, 10
VOTES = 3 ** len(ASSUMED)
#: Characters on either side that labelers and classifier see, hash cells of features per kind.
AROUND, CELLS = 40, 256
#: Least probability of a span that the classifier adds.
SURE = 0.9
#: Elements of an array that are summed one by one; beyond, sums are summed.
STEP = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _sums_before(numbers: Column, use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``use`` of a function that gives the sum of all numbers before a place."""
    some = lambda k, n: F.slice(numbers, k * STEP + 1, n)
    parts = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / STEP).cast("int")), lambda k: _sum(some(k, STEP)))
    heads = lambda parts: F.transform(parts, lambda _, k: _sum(F.slice(parts, F.lit(1), k)))
    block = lambda i: F.floor(i / STEP).cast("int")
    return _let(parts, lambda parts: _let(heads(parts), lambda head: use(lambda i: F.get(head, block(i)) + _sum(some(block(i), i % STEP)))))


def _matches(text: Column, pattern: str, use: Callable[[Column, Column], Column]) -> Column:
    """``use(gaps, matches)``: the pieces of a text around the matches of a pattern, and these; null without matches."""
    return _let(F.struct(F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")),
                lambda m: F.when(F.size(m["found"]) > 0, use(m["gaps"], m["found"])))


def _spans(gaps: Column, found: Column, more: Callable[[Column, Column, Column], dict[str, Column]]) -> Column:
    """Start and end of every match, with further fields made of the match and its place."""
    sizes = F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))

    def located(before: Callable[[Column], Column]) -> Column:
        def span(match: Column, i: Column) -> Column:
            return _let(before(i) + F.length(F.get(gaps, i)), lambda start: F.struct(
                start.alias("start"), (start + F.length(match)).alias("end"), *[c.alias(n) for n, c in more(match, F.get(gaps, i), F.get(gaps, i + 1)).items()]))
        return F.transform(found, span)

    return _let(sizes, lambda sizes: _sums_before(sizes, located))


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's base pattern counts."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {"email": F.lit(True), "ip": match.rlike(FORM["ip"]), "phone": F.length(digits).between(8, 15),
            "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)}[kind]


def _base_matches(text: Column, kind: str, use: Callable[[Column, Column], Column]) -> Column:
    sign = {"email": "@", "phone": "+"}.get(kind, "")
    return F.when(text.contains(sign), _matches(text, BASE[kind], use))


def _base_spans(text: Column, kind: str) -> Column:
    spans = _base_matches(text, kind, lambda gaps, found: _spans(gaps, found, lambda match, *_: {"valid": _valid(kind, match)}))
    place = F.transform(F.filter(spans, lambda s: s["valid"]), lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"], s["end"]))
    return F.coalesce(place, F.array().cast("array<struct<kind:int,start:int,end:int>>"))


def _without_base(text: Column, kind: str) -> Column:
    """The text with a line break for every character of a valid base match."""
    hidden = lambda gap, match: F.concat(gap, F.when(_valid(kind, match), F.repeat(F.lit("\n"), F.length(match))).otherwise(F.coalesce(match, F.lit(""))))
    return F.coalesce(_base_matches(text, kind, lambda gaps, found: F.array_join(F.zip_with(gaps, found, hidden), "")), text)


def _plain(kind: str, match: Column) -> Column:
    """A match without its separators, signs that are spelled out put back."""
    if kind == "email":
        return F.regexp_replace(F.regexp_replace(match, r"\x20?[(\[]at[)\]]\x20?|\x20at\x20|\x20@\x20?|@\x20", "@"), r"\x20?[(\[]dot[)\]]\x20?|\x20dot\x20", ".")
    return F.regexp_replace(match, {"ip": r"[\[\]]", "card": "[^0-9]", "phone": r"[\x20.-]"}[kind], "")


def _judged(kind: str, match: Column, before: Column, after: Column) -> dict[str, Column]:
    """Votes of the labelers, as one number of base 3, and hash cells of the span's features."""
    k = KINDS.index(kind)

    def judge(s: Column) -> Column:
        plain, before, after = s["plain"], s["before"], s["after"]
        form = plain.rlike(FORM[kind]) & (F.call_function("luhn_check", plain) if kind == "card" else F.lit(True))
        cue = F.when(before.rlike(CUE[kind]), 1).when(before.rlike(OTHER), 0).otherwise(2)
        apart = before.rlike(r"(?:^|[\s(:<\"'])$") & after.rlike(r"^(?:$|[\s).,;:!?>\"'])")
        votes = [form.cast("int"), plain.rlike(LISTED[kind]).cast("int"), cue, apart.cast("int")]
        shape = F.regexp_replace(F.regexp_replace(s["match"], "[0-9]+", "0"), r"\p{L}+", "a")
        word = lambda text, pattern: F.lower(F.regexp_extract(text, pattern, 0))
        features = [*votes, shape, F.length(plain), word(before, r"\w+\W*$"), word(after, r"^\W*\w+")]
        cells = [F.pmod(F.xxhash64(F.lit(n), f), F.lit(CELLS)).cast("int") + k * CELLS for n, f in enumerate(features)]
        number = sum((v * 3**n for n, v in enumerate(votes)), F.lit(k * VOTES))
        return F.struct(number.cast("int").alias("votes"), F.array(*cells).alias("cells"))

    seen = F.struct(match.alias("match"), _plain(kind, match).alias("plain"), F.right(before, F.lit(AROUND)).alias("before"), F.left(after, F.lit(AROUND)).alias("after"))
    return {"judged": _let(seen, judge)}


def _proposed(text: Column, kind: str) -> Column:
    spans = _matches(text, LOOSE[kind], lambda gaps, found: _spans(gaps, found, lambda *place: _judged(kind, *place)))
    flat = F.transform(spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"], s["end"], s["judged"]["votes"].alias("votes"), s["judged"]["cells"].alias("cells")))
    return F.coalesce(flat, F.array().cast("array<struct<kind:int,start:int,end:int,votes:int,cells:array<int>>>"))


def label_model(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that spans with some votes are personal data, by expectation-maximisation.

    ``counts`` gives the spans per combination of votes (1 for, 0 against, 2
    abstains). Labelers are taken to err independently of each other.
    """
    share, rates = 0.5, [list(r) for r in ASSUMED]
    for _ in range(rounds):
        likely = {}
        for votes in counts:
            odds = share / (1 - share)
            for vote, (yes, no) in zip(votes, rates):
                odds *= 1 if vote == 2 else yes / no if vote else (1 - yes) / (1 - no)
            likely[votes] = odds / (1 + odds)
        total = sum(counts.values())
        share = (sum(n * likely[v] for v, n in counts.items()) + ASSUMED_WEIGHT / 2) / (total + ASSUMED_WEIGHT)
        for k, assumed in enumerate(ASSUMED):
            for side in (0, 1):
                part = {v: n * (likely[v] if side == 0 else 1 - likely[v]) for v, n in counts.items() if v[k] != 2}
                rates[k][side] = (sum(p for v, p in part.items() if v[k]) + ASSUMED_WEIGHT * assumed[side]) / (sum(part.values()) + ASSUMED_WEIGHT)
    return likely


def _table(numbers: list[float]) -> Column:
    """A constant array of doubles."""
    return F.split(F.lit(",".join(map(repr, numbers))), ",").cast("array<double>")


def _classifier(proposed: DataFrame) -> list[float]:
    """Weight of every feature cell, then of every kind, learnt from the label model's probabilities."""
    chance = [0.0] * len(KINDS) * VOTES
    counts = dict(proposed.groupBy("votes").count().collect())
    for k in range(len(KINDS)):
        digits = {tuple(number // 3**n % 3 for n in range(len(ASSUMED))): number + k * VOTES for number in range(VOTES)}
        seen = {v: counts[number] for v, number in digits.items() if number in counts}
        for votes, p in label_model(seen).items() if seen else ():
            chance[digits[votes]] = p
    cells = proposed.withColumn("p", F.get(_table(chance), F.col("votes"))).select("p", F.explode("cells").alias("cell"))
    sums = {r.cell: (r.yes, r.n - r.yes) for r in cells.groupBy("cell").agg(F.sum("p").alias("yes"), F.count("*").alias("n")).collect()}
    weights, kinds = [0.0] * len(KINDS) * CELLS, []
    for k in range(len(KINDS)):
        own = {c: s for c, s in sums.items() if c // CELLS == k}
        yes, no = (sum(s[side] for s in own.values()) + 1 for side in (0, 1))
        kinds.append(math.log(yes / no))
        for cell, (a, b) in own.items():
            weights[cell] = math.log((a + UNSEEN_WEIGHT * yes / (yes + no)) / (b + UNSEEN_WEIGHT * no / (yes + no))) - kinds[k]
    return weights + kinds


def find_personal_data(docs: DataFrame, sure: float = SURE) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: doc_id, ``base``, the spans of the fixed patterns, and ``added``,
    those that the classifier finds at least ``sure`` in what these leave. A span
    has kind (its place in ``KINDS``), start and end, counted in characters, and
    spans are sorted by these. Null and empty texts have none; repeated rows are
    treated alike. Spans of one kind never overlap.

    Texts are read once. What both models learn from is counted over all proposed
    spans, by combination of votes and by hash cell, so its size is fixed.
    """
    text = F.col("text")
    signs, digits = F.lit(False), text.rlike("[0-9]")
    for sign in ("@", " at ", "(at)", "[at]"):
        signs |= text.contains(sign)
    rows = with_columns_once(docs.select("doc_id", "text"), {"signs": F.when(signs, text), "digits": F.when(digits, text)}).drop("text")
    source = {kind: F.col("signs" if kind == "email" else "digits") for kind in KINDS}
    seen = F.transform(F.concat(*[_proposed(source[k], k) for k in KINDS]), lambda s: F.struct(s["votes"], s["cells"]))
    rows = with_columns_once(rows, {"base": F.concat(*[_base_spans(source[k], k) for k in KINDS]), "seen": seen, **{k: _without_base(source[k], k) for k in KINDS}})
    found = materialize(rows.select("doc_id", "base", "seen", F.concat(*[_proposed(F.col(k), k) for k in KINDS]).alias("left")))
    weights = _table(_classifier(found.select(F.inline("seen"))))
    score = lambda s: F.aggregate(s["cells"], F.get(weights, s["kind"] + len(KINDS) * CELLS), lambda total, cell: total + F.get(weights, cell))
    added = F.filter("left", lambda s: score(s) >= math.log(sure / (1 - sure)))
    return found.select("doc_id", "base", F.transform(added, lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("added"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed patterns' spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    of_kind = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.array_sort(F.concat("base", "added"))).alias("spans"))
