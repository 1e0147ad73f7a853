"""Find and mask personal data in whole texts, with Spark SQL expressions only.

Patterns propose spans; validators confirm them: octet ranges for IP addresses, the
Luhn sum for payment cards, mod-97 for bank account numbers, digit counts for phone
numbers.  Words such as "phone" or "card" shortly before a span raise its score.

A pattern's matches and the text between them alternate, so positions follow from
their lengths.  Spans count code points, end exclusive.  No shuffle is needed.

The patterns for addresses, cards and phones never scan a run of characters twice: they
start at the beginning of a run or where the last match ended, and do not give characters
back.  An account number has its country's fixed length, so its match ends where the number
ends, whatever word follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.spans import span_report
from txnscope.llm.tables import documents

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")
MASKED_IN_TURN = ("email", "iban", "phone", "card", "ip")
#: Countries by the length of their account numbers (IBAN), where all but the country code are digits, and where letters occur too.
DIGITS_ONLY = {
    15: "NO", 16: "BE", 18: "DK FI FO GL SD", 19: "SI", 20: "AT BA EE LT MN XK", 21: "HR", 22: "CR DE ME RS VA", 23: "AE IL TL",
    24: "CZ ES SE SK TN", 25: "AO CV LY MZ PT ST", 26: "IS", 27: "BI DJ MR", 28: "HU PL", 29: "EG",
}
WITH_LETTERS = {
    18: "FK NL", 19: "MK", 20: "KZ LU", 21: "CH LI LV", 22: "BG BH GB GE IE", 23: "GI IQ OM SO", 24: "AD MD PK RO SA VG", 25: "GW",
    26: "DZ IR TR", 27: "CF CG CM FR GA GQ GR IT KM MC MG SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN LB MA ML NE NI SN SV TG",
    29: "BR PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_numbers() -> str:
    """A pattern with one alternative per length, as single spaces may stand between any two characters."""
    kinds = [(*item, "[0-9]") for item in DIGITS_ONLY.items()] + [(*item, "[A-Z0-9]") for item in WITH_LETTERS.items()]
    numbers = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?{character}){{{length - 4}}}" for length, countries, character in kinds)
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{numbers})(?![A-Za-z0-9])"


PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _account_numbers(),
}
#: How sure a valid span is by itself, and the words that make it surer.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
CONTEXT = {"email": "mail|contact", "ip": r"\bip\b|address|host", "card": "card|visa|credit", "phone": "phone|tel|call|mobile", "iban": "iban|account|bank"}
CONTEXT_CHARACTERS, CONTEXT_SCORE = 40, 0.1
#: Matches are placed in groups of so many, because an array that grows by one is copied each time.
GROUP = 100
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    digits = F.split(F.reverse(_digits(found)), "")
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _passes_mod_97(found: Column) -> Column:
    """Whether the number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    characters = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")

    def add(rest: Column, c: Column) -> Column:
        return F.when(c <= "9", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(characters, F.lit(0), add) == 1


def _is_valid(kind: str, found: Column) -> Column:
    size = F.length(_digits(found))
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(size.between(12, 19), _passes_luhn(found)).otherwise(False)
    if kind == "phone":
        return size.between(9, 15)
    if kind == "iban":
        return _passes_mod_97(found)
    return F.lit(True)


def _placed(found: str, between: str) -> Column:
    """The matches in groups: the length of each group's text, and its spans counted from the group's start."""
    empty = F.array().cast("array<struct<start: int, end: int, found: string, before: string>>")

    def place(state: Column, i: Column) -> Column:
        text, match = F.get(between, i), F.get(found, i)
        start = state["at"] + F.length(text)
        end = start + F.length(match)
        before = F.lower(F.right(text, F.lit(CONTEXT_CHARACTERS)))
        span = F.struct(start.alias("start"), end.alias("end"), match.alias("found"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    firsts = F.sequence(F.lit(0), F.size(found) - 1, F.lit(GROUP))
    placed = F.transform(
        firsts,
        lambda first: F.aggregate(F.sequence(first, F.least(first + GROUP, F.size(found)) - 1), F.struct(F.lit(0).alias("at"), empty.alias("spans")), place),
    )
    return F.when(F.size(found) > 0, placed)


def _starts(groups: str) -> Column:
    """Where each group starts in the text."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(groups, state, lambda s, g: F.struct((s["at"] + g["at"]).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts")))["starts"]


def _spans(kind: str) -> Column:
    """The valid matches of one kind as (start, rank, kind, end, score)."""

    def span(s: Column, shift: Column) -> Column:
        score = F.lit(SCORES[kind]) + F.when(s["before"].rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        return F.struct((s["start"] + shift).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), (s["end"] + shift).alias("end"), score.alias("score"))

    def group(g: Column, i: Column) -> Column:
        return F.transform(F.filter(g["spans"], lambda s: _is_valid(kind, s["found"])), lambda s: span(s, F.get(f"{kind}_starts", i)))

    nothing = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, score: double>>")
    return F.coalesce(F.flatten(F.transform(f"{kind}_groups", group)), nothing)


def with_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """docs with a column of all confirmed spans, an array of (start, rank, kind, end, score) by start and kind.

    NULL and empty texts have none; repeated rows each keep theirs.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    row = docs.select(F.struct("*").alias("row"), body.alias("body"))
    row = row.select("*", *(F.regexp_extract_all("body", F.lit(p), F.lit(0)).alias(kind) for kind, p in PATTERNS.items()))
    row = row.select("*", *(F.when(F.size(kind) > 0, F.split("body", p, -1)).otherwise(none).alias(f"{kind}_between") for kind, p in PATTERNS.items()))
    row = row.select("*", *(_placed(kind, f"{kind}_between").alias(f"{kind}_groups") for kind in KINDS))
    row = row.select("*", *(_starts(f"{kind}_groups").alias(f"{kind}_starts") for kind in KINDS))
    return row.select("row.*", F.array_sort(F.concat(*map(_spans, KINDS))).alias(into))


def _masked(kind: str):
    """The text before a match, and the match or its mark."""

    def mask(clear: Column, i: Column) -> Column:
        match = F.get("found", i)
        return F.concat(clear, F.when(match.isNull(), "").when(_is_valid(kind, match), f"[{kind.upper()}]").otherwise(match))

    return mask


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """docs (text string, n_chars bigint, and others unchanged) with each confirmed match replaced by its kind in brackets.

    One kind is masked after the other, the longest forms first, so overlapping matches become one
    mark; n_chars follows the new text.  NULL texts stay NULL.
    """
    row = docs.select(F.struct("*").alias("row"), F.col("text").alias("body"))
    for kind in MASKED_IN_TURN:
        pattern = PATTERNS[kind]
        row = row.select("row", "body", F.regexp_extract_all("body", F.lit(pattern), F.lit(0)).alias("found"))
        row = row.select("row", "body", "found", F.when(F.size("found") > 0, F.split("body", pattern, -1)).alias("between"))
        row = row.select("row", F.coalesce(F.array_join(F.transform("between", _masked(kind)), ""), "body").alias("body"))
    changed = {"text": F.col("body"), "n_chars": F.length("body").cast("bigint")}
    return row.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def personal_data_per_document(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how much personal data of each plain kind it holds, its digest, and all spans."""
    return span_report(with_personal_data(documents(spark, sf_dir).select("doc_id", "text")), "personal_data", BASE_KINDS)
