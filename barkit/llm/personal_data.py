"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

Spark has no function that gives all positions of a pattern.  They follow from
two functions that do: the pieces between matches and the matches themselves
alternate, so the summed lengths are the positions.

The patterns are written so that Java's engine takes linear time and constant
stack on any text: a match can only begin where a run of its characters begins
or where the last match ended, and repeated groups never give characters back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm.common import table

#: Base kinds in their order; each pattern takes the leftmost matches that don't overlap.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Added to the base kinds: international bank account numbers, in groups or in one piece.
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
    # Keys, tokens and passwords: long runs of letters and digits, which only their context tells from other codes.
    "secret": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+",
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: What a text must contain for the pattern to be tried at all.
NEEDED = {"email": "@", "phone": "+"}
#: Words close to a span that speak for its kind.
CONTEXT = {
    "email": "mail|contact|write|address",
    "ip": "ip|server|host|login",
    "card": "card|visa|credit|payment|karte|tarjeta|carte",
    "phone": "phone|call|tel|fax|mobile",
    "iban": "iban|account|bank|konto|cuenta|compte",
    "secret": "token|secret|passw|api.?key|credential|bearer",
}
CONTEXT_CHARS = 40
#: Kinds that no checksum or number of digits confirms.
UNCONFIRMED = ("secret",)
#: Scores of a confirmed and of another span; NEARBY is added for a context word.  Added kinds need ACCEPTED.
CONFIRMED, POSSIBLE, NEARBY, ACCEPTED = 0.6, 0.3, 0.3, 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.split(F.reverse(digits), "")
    values = F.transform(
        places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def mod_97(number: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its letters counting 10 to 35."""
    plain = F.replace(number, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def step(rest: Column, sign: Column) -> Column:
        letter = F.ascii(sign) - 55
        return F.when(letter >= 10, (rest * 100 + letter) % 97).otherwise((rest * 10 + sign.cast("int")) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        # A part of more than three digits may still be small: 0001.
        return F.forall(F.split(match, "[.]"), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(match, "[.]"), lambda part: F.coalesce(F.right(part, F.lit(4)).cast("int"), F.lit(0)) <= 255
        )
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return mod_97(match)
    if kind == "secret":
        return match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    return F.lit(True)


def _proposed(kind: str, text: Column) -> Column:
    """Array of (start, match) of the kind's pattern; positions are code points."""
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    pieces = F.transform(F.split(text, PATTERNS[kind], -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    # Candidates are few, so carrying the starts along costs little.
    lengths = F.arrays_zip(pieces.alias("gap"), F.transform(matches, F.length).alias("length"))
    starts = F.aggregate(
        lengths,
        start,
        lambda s, x: F.struct(
            (s["at"] + x["gap"] + F.coalesce(x["length"], F.lit(0))).alias("at"),
            F.when(x["length"].isNull(), s["starts"]).otherwise(F.array_append(s["starts"], s["at"] + x["gap"])).alias("starts"),
        ),
        lambda s: s["starts"],
    )
    return F.arrays_zip(starts.alias("start"), matches.alias("match"))


def _confirmed(kind: str, text: Column) -> Column:
    """Array of (start, order, kind, end, score) of the kind's valid spans."""

    def scored(x: Column) -> Column:
        first = F.greatest(x["start"] + 1 - CONTEXT_CHARS, F.lit(1))
        around = F.lower(F.substr(text, first, F.length(x["match"]) + 2 * CONTEXT_CHARS))
        return F.struct(
            x["start"].alias("start"),
            F.lit(list(PATTERNS).index(kind)).alias("order"),
            F.lit(kind).alias("kind"),
            (x["start"] + F.length(x["match"])).alias("end"),
            (F.lit(POSSIBLE if kind in UNCONFIRMED else CONFIRMED) + F.when(around.rlike(CONTEXT[kind]), NEARBY).otherwise(0.0)).alias("score"),
        )

    possible = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED else text.rlike("[0-9]")
    if kind in UNCONFIRMED:
        possible = possible & F.lower(text).rlike(CONTEXT[kind])
    return F.when(possible, F.transform(F.filter(_proposed(kind, text), lambda x: _valid(kind, x["match"])), scored))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``spans``, an array of (start, order, kind, end, score).

    Spans are sorted by start, then kind; they count code points and leave out
    the end.  Spans of different kinds may overlap.  Null counts as the empty
    text, which has no spans.  Repeated rows give repeated results, and an empty
    table an empty one.  Accounts need a valid checksum, secrets a word nearby that
    says what they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    every = F.flatten(F.array_compact(F.array(*[_confirmed(kind, text) for kind in PATTERNS])))
    accepted = F.filter(every, lambda s: s["kind"].isin(*BASE_KINDS) | (s["score"] >= ACCEPTED))
    return docs.select(id_col, F.array_sort(accepted).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of spans of each base kind, a digest of them, and all spans with their scores."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in BASE_KINDS]
    counts = [(F.size("spans") - rest).cast("long").alias(f"n_{k}") for k, rest in zip(BASE_KINDS, counts, strict=True)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )
