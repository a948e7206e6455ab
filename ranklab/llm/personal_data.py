"""Finds and masks personal data, with DataFrame functions only.

Four kinds have a fixed form and a check: e-mail addresses, IP addresses, card numbers and phone
numbers.  Numbers that have no such form, say a phone number without its country code, are
candidates.  Labelers vote on each candidate: its shape, a gazetteer of words that announce
personal data, a gazetteer of words that announce other numbers, its length, and what stands
around it.  Expectation-maximisation estimates how far each labeler can be trusted, and its
beliefs train the classifier that decides.  There are few patterns of votes, so both run over a
table of counts whose size doesn't depend on the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklab.llm.frames import table

# \G and the look-behinds only keep a failed attempt from being repeated at every later character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
CANDIDATE = r"(?:\G|(?<![0-9A-Za-z+]))[(]?[0-9][0-9().\x20-]{5,20}[0-9](?![0-9A-Za-z])"
# Words that stand before personal numbers, and before other ones, in the languages of the texts.
PERSONAL_WORDS = ("account born call card cell compte contact cuenta fax handy iban karte konto llamar mobile móvil "
                  "passport phone ssn tarjeta tel teléfono telefon téléphone").split()
OTHER_WORDS = "article chapter figure isbn kapitel line order page part price section seite table total version year".split()
CONTEXT = 24
VOTES = ("shape", "announced", "digits", "set_apart", "not_other")
SPAN = "array<struct<start:int,end:int,body:string>>"


def _found(text: Column, pattern: str, hint: str = "") -> Column:
    """Start, end and text of every match.  Matches and the gaps between them give the places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(matches.alias("body"), F.split(text, pattern, -1).alias("gap"))
    add = lambda state, pair: F.when(pair["body"].isNull(), state).otherwise(F.struct(
        (state["at"] + F.length(pair["gap"]) + F.length(pair["body"])).alias("at"),
        F.concat(state["found"], F.array(F.struct(
            (state["at"] + F.length(pair["gap"])).alias("start"),
            (state["at"] + F.length(pair["gap"]) + F.length(pair["body"])).alias("end"),
            pair["body"].alias("body")))).alias("found")))
    none = F.array().cast(SPAN)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    may = F.contains(text, F.lit(hint)) if hint else F.lit(True)
    return F.when(may & text.rlike("[0-9@]"), spans).otherwise(none)


def _luhn(digits: Column) -> Column:
    def add(total, place):
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _digits(body: Column) -> Column:
    return F.regexp_replace(body, "[^0-9]", "")


CHECKS = {
    "email": lambda body: F.lit(True),
    "ip": lambda body: body.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
    "card": lambda body: F.length(_digits(body)).between(13, 19) & _luhn(_digits(body)),
    "phone": lambda body: F.length(_digits(body)).between(9, 15),
}


def _labelled(text: Column, base: Column) -> Column:
    """Candidates outside the checked spans, each with one vote (1 for, 0 against) a labeler."""
    def votes(c):
        before = F.lower(F.substring(text, F.greatest(c["start"] - CONTEXT + 1, F.lit(1)), F.least(c["start"], F.lit(CONTEXT))))
        word = lambda words: before.rlike(r"(?:^|[^\p{L}])(?:" + "|".join(words) + r")[^\p{L}]*$")
        size = F.length(_digits(c["body"]))
        by_labeler = (
            c["body"].rlike(r"^(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|(?:[0-9]{4}[ -]){3}[0-9]{4})$"),
            word(PERSONAL_WORDS), size.between(9, 16),
            c["body"].rlike("[ ().-]") & ~before.rlike(r"[0-9][^\p{L}]*$"), ~word(OTHER_WORDS))
        return F.struct(c["start"].alias("start"), c["end"].alias("end"),
                        *[v.cast("int").alias(name) for v, name in zip(by_labeler, VOTES, strict=True)])

    outside = F.filter(_found(text, CANDIDATE), lambda c: ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return F.transform(outside, votes)


def trust(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each pattern of votes is personal, by expectation-maximisation.

    Votes are taken as independent given the truth.  It starts from labelers that are right four
    times in five; one count in a hundred is invented for each side, so no labeler gets absolute.
    """
    share, right = 0.2, [[0.2, 0.8]] * len(VOTES)
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            sides = [1 - share, share]
            for vote, chance in zip(votes, right, strict=True):
                sides = [s * (c if vote else 1 - c) for s, c in zip(sides, chance, strict=True)]
            belief[votes] = sides[1] / sum(sides)
        total = [sum(n * (1 - belief[v]) for v, n in counts.items()), sum(n * belief[v] for v, n in counts.items())]
        few = 0.01 * sum(total) + 1
        share = (total[1] + 0.2 * few) / (sum(total) + few)
        right = [[(sum(n * abs(1 - side - belief[v]) * v[k] for v, n in counts.items()) + few * (0.2, 0.8)[side]) / (total[side] + few)
                  for side in (0, 1)] for k in range(len(VOTES))]
    return belief


@dataclass
class SpanClassifier:
    """Weights of a logistic regression over the votes; the last one is the intercept."""

    weights: tuple[float, ...]

    def accepts(self, candidate: Column) -> Column:
        return sum((candidate[v] * w for v, w in zip(VOTES, self.weights, strict=False)), F.lit(self.weights[-1])) >= 0


def train(counts: dict[tuple[int, ...], int], steps: int = 400) -> SpanClassifier:
    """Fit the classifier to the beliefs about every pattern of votes, weighted by its count."""
    belief, weights, total = trust(counts), [0.0] * (len(VOTES) + 1), sum(counts.values())
    if not total:
        return SpanClassifier((0.0,) * len(VOTES) + (-1.0,))
    for _ in range(steps):
        slope = [0.0] * len(weights)
        for votes, n in counts.items():
            x = (*votes, 1)
            miss = 1 / (1 + math.exp(-sum(a * b for a, b in zip(x, weights, strict=True)))) - belief[votes]
            slope = [s + n / total * miss * a for s, a in zip(slope, x, strict=True)]
        weights = [0.999 * w - 2 * s for w, s in zip(weights, slope, strict=True)]
    return SpanClassifier(tuple(weights))


def _checked(text: Column, kind: str) -> Column:
    passing = F.filter(_found(text, PATTERNS[kind], HINTS[kind]), lambda m: CHECKS[kind](m["body"]))
    return F.transform(passing, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def _with_base(documents: DataFrame, text: str, base: str) -> DataFrame:
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return documents.withColumn(base, F.concat(*[_checked(whole, kind) for kind in PATTERNS]))


def fit(documents: DataFrame) -> SpanClassifier:
    """Learn from the candidates of all documents; what is gathered is a count a pattern of votes."""
    seen = _with_base(documents.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")), "text", "base")
    votes = seen.select(F.explode(_labelled(F.col("text"), F.col("base"))).alias("c")).groupBy(*[F.col(f"c.{v}") for v in VOTES]).count()
    return train({tuple(r[:-1]): r[-1] for r in votes.collect()})


def find(documents: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """``doc_id``, ``text`` (null as empty), ``base`` spans and ``added`` ones of every row.

    A span has ``kind``, ``start`` and ``end`` in characters, ordered by kind and start.  Spans of
    different kinds may overlap; added ones, of kind ``number``, overlap no base span.
    """
    classifier = classifier or fit(documents)
    seen = _with_base(documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")), "text", "base")
    return seen.withColumn("added", F.transform(
        F.filter(_labelled(F.col("text"), F.col("base")), classifier.accepts),
        lambda c: F.struct(F.lit("number").alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))


def mask(documents: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """``documents`` with ``<kind>`` in place of every span; all columns stay, null texts too.

    Of overlapping spans the first gives the kind, and all characters that any covers go.  Where
    there is an ``n_chars`` column it gets the new length.
    """
    classifier = classifier or fit(documents)
    names = {"base", "spans", *documents.columns}
    base = next(n for n in (f"base{i}" for i in range(len(names) + 1)) if n not in names)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    added = F.transform(F.filter(_labelled(text, F.col(base)), classifier.accepts),
                        lambda c: F.struct(F.lit("number").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    in_order = F.array_sort(F.transform(F.concat(F.col(base), added), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    piece = lambda state, upto: F.substring(text, state["at"] + 1, upto - state["at"])
    masked = F.aggregate(
        in_order, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(state["done"], piece(state, s["start"]), F.lit("<"), s["kind"], F.lit(">")))
            .otherwise(state["done"]).alias("done")),
        lambda state: F.concat(state["done"], piece(state, F.length(text))))
    new = F.when(F.col("text").isNull() | (F.size(in_order) == 0), F.col("text")).otherwise(masked)
    result = _with_base(documents, "text", base).withColumn("text", new)
    if "n_chars" in documents.columns:
        result = result.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return result.select(*documents.columns)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts by kind, all spans, and a digest of the checked ones."""
    found = find(table(spark, root, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in PATTERNS], F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        written(F.concat("base", "added")).alias("spans"))
