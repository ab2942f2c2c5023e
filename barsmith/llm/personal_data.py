"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.spans import match_spans

EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_IN_RANGE = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"

# Kinds in the order that breaks ties between spans that start together.
KINDS = ("email", "ip", "card", "phone", "iban")
BASE_KINDS = KINDS[:4]

# Words whose presence near a span makes the reading as that kind more likely.
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": "address|host|server|login",
    "card": "card|credit|visa|payment",
    "phone": "phone|call|mobile|tel",
    "iban": "iban|bank|account|transfer",
}
CONTEXT_REACH = 40
PRIOR = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _mod97_is_one(text: Column) -> Column:
    """The account-number checksum: letters count as 10 to 35, country and check digits go last."""
    compact = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    value = F.aggregate(
        F.split(turned, ""), F.lit(0),
        lambda rest, c: F.when(c == "", rest)
        .when(c.between("0", "9"), (rest * 10 + c.cast("int")) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97))
    return F.char_length(compact).between(15, 34) & (value == 1)


def _confirmed(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(IP_IN_RANGE)
    if kind == "card":
        return F.char_length(_digits(text)).between(14, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.char_length(_digits(text)).between(10, 15)
    if kind == "iban":
        return _mod97_is_one(text)
    return F.lit(True)


def _findings(text: Column, kind: str, pattern: str) -> Column:
    def describe(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_REACH, F.lit(0))
        around = F.lower(F.substring(text, begin + 1, span["end"] - begin + CONTEXT_REACH))
        score = F.lit(PRIOR[kind]) + F.when(around.rlike(CONTEXT[kind]), 0.2).otherwise(0.0)
        return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"),
                        span["end"].alias("end"), F.lit(kind).alias("kind"), span["text"].alias("text"),
                        score.alias("score"))

    return F.transform(F.filter(match_spans(text, pattern), lambda s: _confirmed(kind, s["text"])), describe)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row its id and ``findings``: kind, start, end, text and score, ordered by start and kind.

    Offsets count code points, the end is exclusive. E-mail addresses, IP addresses,
    payment cards (Luhn), phone numbers and bank accounts (mod 97) are found, each kind
    by itself, so spans of different kinds may overlap. The score starts from the kind's
    prior and rises when a related word stands within 40 characters. Null and empty
    texts have no findings; repeated rows are each kept; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "iban": IBAN}
    found = F.concat(*[_findings(text, kind, patterns[kind]) for kind in KINDS])
    return docs.select(F.col(id_col), F.array_sort(found).alias("findings"))
