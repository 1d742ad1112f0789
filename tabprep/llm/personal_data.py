"""Personal data in text: patterns propose, checksums confirm, nearby words adjust the score.

Everything is one row-wise expression of built-in functions, so the job needs no
shuffle.  The patterns cannot backtrack far: a run of characters that may start
a match is tried once, however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
ACCEPT = 0.5
RUN = 256  # matches


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn checksum."""
    digits = F.reverse(_digits(value))

    def worth(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number of letters and digits leaves 1 by 97, its first four characters last."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        char = F.substring(turned, i, F.lit(1))
        number = F.ascii(char)
        return F.when(number < 58, (rest * 10 + number - 48) % 97).otherwise((rest * 100 + number - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _digit_count(low: int, high: int):
    return lambda value: F.length(_digits(value)).between(low, high)


def _octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                    & (F.coalesce(part.try_cast("int"), F.lit(999)) <= 255))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap test that every text with a match passes, ``valid``
    confirms a match, and the score starts at ``score``; a word of ``near`` just
    before the match adds 0.3 and one of ``unlike`` takes 0.2.  The score decides
    only for kinds outside ``BASE_KINDS``.
    """

    name: str
    pattern: str
    hint: str
    score: float
    valid: object = None
    near: str | None = None
    unlike: str | None = None


NUMBERING = r"\b(order|invoice|version|isbn|serial|bestellung|factura|commande)\b"
KINDS = (
    Kind("email",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]\\.[0-9]", 0.7, _octets, r"\b(ip|host|server|address)\b", NUMBERING),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9][\\x20-]?[0-9]", 0.8,
         lambda v: _digit_count(14, 19)(v) & luhn_valid(v), r"\b(card|visa|karte|carte|tarjeta)\b", NUMBERING),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "\\+[0-9]", 0.8, _digit_count(10, 15),
         r"\b(phone|call|tel|fax|mobile|telefon|tel[eé]fono|t[eé]l[eé]phone)\b", NUMBERING),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", 0.6,
         mod97_valid, r"\b(iban|account|konto|compte|cuenta)\b"),
    Kind("local_phone", r"(?<![0-9+.-])(?<![0-9)]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "[0-9]{3}[\\x20.-][0-9]{4}", 0.3,
         None, r"\b(phone|call|tel|fax|mobile|telefon|tel[eé]fono|t[eé]l[eé]phone)\b", NUMBERING),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,128}(?![A-Za-z0-9])", "(?i)token|passw|secret|key", 0.3,
         lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]"), r"(token|password|passwd|secret|key)[\"']?\s*[=:]\s*[\"']?$"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _matches(text: Column, pattern: str, valid) -> Column:
    """Every valid match with its place and the characters before it.

    The gaps between matches and the matches add up to the text.  They are walked in
    runs, so that a list which grows with every match stays short.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(state: Column, pair: Column) -> Column:
        gap, value = pair["0"], F.coalesce(pair["1"], F.lit(""))
        start = state["at"] + F.length(gap)
        before = _last(F.concat(state["before"], _last(gap)))
        hit = F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), before.alias("before"))
        kept = pair["1"].isNotNull() if valid is None else pair["1"].isNotNull() & valid(value)
        return F.struct((start + F.length(value)).alias("at"), _last(F.concat(before, _last(value))).alias("before"),
                        F.when(kept, F.array_append(state["hits"], hit)).otherwise(state["hits"]).alias("hits"))

    def walk(found: Column) -> Column:
        def add_run(state: Column, first: Column) -> Column:
            begin = F.struct(state["at"].alias("at"), state["before"].alias("before"), none.alias("hits"))
            run = F.aggregate(F.slice(found, first, F.lit(RUN)), begin, add)
            return F.transform(F.array(run), lambda r: F.struct(
                r["at"].alias("at"), r["before"].alias("before"), F.array_append(state["runs"], r["hits"]).alias("runs")))[0]

        begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array(none).alias("runs"))
        return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(found), F.lit(RUN)), begin, add_run, lambda state: state["runs"]))

    # an array of one binds a value, which each step would otherwise compute again
    return F.transform(F.array(pairs), walk)[0]


def _last(value: Column) -> Column:
    return F.substring(value, -CONTEXT_CHARS, CONTEXT_CHARS)


def _scored(text: Column, kind: Kind, rank: int) -> Column:
    def score(hit: Column) -> Column:
        before = F.lower(hit["before"])
        total = F.lit(kind.score)
        if kind.near:
            total = total + F.when(before.rlike(kind.near), 0.3).otherwise(0.0)
        if kind.unlike:
            total = total - F.when(before.rlike(kind.unlike), 0.2).otherwise(0.0)
        return F.least(total, F.lit(1.0))

    spans = F.transform(_matches(text, kind.pattern, kind.valid), lambda hit: F.struct(
        hit["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), hit["end"].alias("end"),
        hit["value"].alias("value"), score(hit).alias("score")))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string,score:double>>")
    if kind.name not in BASE_KINDS:
        spans = F.filter(spans, lambda span: span["score"] >= ACCEPT)
    return F.when(text.rlike(kind.hint), spans).otherwise(empty)


def personal_spans(text: Column) -> Column:
    """All accepted spans of ``text`` by start: ``(start, rank, kind, end, value, score)``.

    Places count code points and ends are exclusive; spans of one kind never
    overlap.  A null text is empty.  A match that fails its checksum is dropped
    and not tried again in part.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.array_sort(F.concat(*[_scored(text, kind, rank) for rank, kind in enumerate(KINDS)]))
