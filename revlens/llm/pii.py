"""Find and mask personal data in text.

Regular expressions propose spans, validators (Luhn for cards, mod-97 for bank
accounts, part and digit counts for addresses and phones) confirm them, and
words near a span raise its score.  Each of the four base kinds is reported
whenever its validator passes; the added kinds (``iban``, ``local_phone``) are
reported from a score of :data:`MIN_SCORE` on.

A null or empty text has no spans.  Every scan takes time linear in the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
MIN_SCORE = 0.6
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
_CONTEXT = {
    "email": re.compile(r"mail|contact|correo|kontakt", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|tel|mobil|fax", re.I),
    "iban": re.compile(r"iban|bank|account|konto|compte|cuenta", re.I),
    "local_phone": re.compile(r"phone|call|tel|mobil|fax", re.I),
}
_PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.7, "local_phone": 0.4}

SPAN_TYPE = ArrayType(
    StructType()
    .add("kind", StringType())
    .add("start", IntegerType())
    .add("end", IntegerType())
    .add("score", DoubleType())
)
DIGEST_TYPE = StructType()
for _name in (*(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"):
    DIGEST_TYPE.add(_name, LongType() if _name.startswith("n_") else StringType())


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number without spaces passes the mod-97 check."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from each ``@`` outwards, so long runs are read once."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m.group())) <= 15:
            yield "phone", m.start(), m.end()
    for m in _IBAN.finditer(text):
        account = m.group().replace(" ", "")
        if 15 <= len(account) <= 34 and mod97(account):
            yield "iban", m.start(), m.end()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", m.start(), m.end()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Confirmed spans as (kind, start, end, score), by kind, then start.

    Offsets count code points and the end is exclusive.
    """
    spans = []
    for kind, start, end in _proposals(text or ""):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = _PRIOR[kind] + (CONTEXT_BONUS if _CONTEXT[kind].search(near) else 0.0)
        if kind in BASE_KINDS or score >= MIN_SCORE:
            spans.append((kind, start, end, min(score, 1.0)))
    return spans


def mask_spans(text: str | None, spans) -> str | None:
    """The text with every span replaced by its kind in brackets.

    Overlapping spans are masked together under the kind that starts first.
    """
    if not text:
        return text
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


@F.pandas_udf(SPAN_TYPE)
def _spans_udf(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda t: [dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)]
    )


@F.pandas_udf(StringType())
def _mask_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: mask_spans(t, find_spans(t)), na_action="ignore")


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column, with kind, offsets and score."""
    return _spans_udf(text)


def mask_personal_data(text: Column) -> Column:
    """The text column with personal data replaced by placeholders; null stays null."""
    return _mask_udf(text)


def _listed(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)


@F.pandas_udf(DIGEST_TYPE)
def _digest_udf(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = find_spans(text)
        base = [s for s in spans if s[0] in BASE_KINDS]
        counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
        digest = hashlib.sha256(_listed(base).encode()).hexdigest()
        rows.append((*counts, digest, _listed(spans)))
    return pd.DataFrame(rows, columns=DIGEST_TYPE.names)


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text."""
    return docs.select("doc_id", _digest_udf("text").alias("found")).select("doc_id", "found.*")
