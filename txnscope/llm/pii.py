"""Finds personal data in texts and masks it.

Regular expressions propose spans.  Checksums confirm card and account numbers,
and words nearby decide about patterns that are common in innocent text too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import use_text_batches, whole_text

# Possessive repeats and look-behinds keep every search linear in the text.
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=[ A-Z0-9])")
NATIONAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")

# Characters of an international bank account number by country, for all in the IBAN registry.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20,
    "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19,
    "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
    "YE": 30,
}

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card", "national_phone")

# Score of a span before its surroundings are looked at, the whole words that
# raise it and those that lower it, as they announce other numbers.  Spans count
# from LEAST_SCORE; base kinds always do.
START_SCORE = {"iban": 0.8, "short_card": 0.3, "national_phone": 0.3}
CONTEXT = {
    "iban": re.compile(r"\b(?:iban|(?:bank)?konto(?:nummer|nr)?|accounts?|comptes?|cuentas?)\b", re.I),
    "short_card": re.compile(r"\b(?:cards?|(?:kredit|debit)?karten?(?:nummer|nr)?|cartes?|tarjetas?|visa|amex|credit)\b", re.I),
    "national_phone": re.compile(
        r"\b(?:(?:tele|cell)?phones?|tel|telefon(?:nummer|nr)?|t[eé]l[eé]phone|tel[eé]fonos?|mobile?|mobilnummer|call|fax)\b", re.I),
}
OTHER_NUMBERS = re.compile(r"\b(?:serial|tracking|isbn|sku|seriennummer)\b", re.I)
CONTEXT_SCORE = 0.4
CONTEXT_CHARS = 40
LONGEST_CONTEXT_WORD = 20
LEAST_SCORE = 0.6


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def passes_mod_97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_emails(text: str) -> Iterator[Span]:
    done = 0
    for host in EMAIL_HOST.finditer(text):
        start = host.start()
        while start > done and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < host.start():
            done = host.end()
            yield Span("email", start, done)


def find_ibans(text: str) -> Iterator[Span]:
    for head in IBAN_START.finditer(text):
        wanted, at, account = IBAN_LENGTHS.get(head[0][:2], 0), head.start(), ""
        while len(account) < wanted and at < len(text) and (text[at] == " " or text[at] in "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"):
            account += text[at].strip()
            at += 1
        if wanted and len(account) == wanted and not text[at:at + 1].isalnum() and passes_mod_97(account):
            yield Span("iban", head.start(), at)


def proposed_spans(text: str) -> Iterator[Span]:
    """Spans whose form and checksum are right."""
    yield from find_emails(text)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield Span("ip", *m.span())
    for m in DIGIT_RUN.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield Span("card" if len(digits) >= 16 else "short_card", *m.span())
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield Span("phone", *m.span())
    yield from find_ibans(text)
    for m in NATIONAL_PHONE.finditer(text):
        yield Span("national_phone", *m.span())


def _is_near(words: re.Pattern, text: str, span: Span) -> bool:
    """Whether one of the words begins within ``CONTEXT_CHARS`` of the span."""
    after = words.search(text, span.end, span.end + CONTEXT_CHARS + LONGEST_CONTEXT_WORD)
    return bool(words.search(text, max(0, span.start - CONTEXT_CHARS), span.start)
                or after and after.start() < span.end + CONTEXT_CHARS)


def _score(text: str, span: Span) -> float:
    return START_SCORE[span.kind] + CONTEXT_SCORE * (_is_near(CONTEXT[span.kind], text, span) - _is_near(OTHER_NUMBERS, text, span))


def find_spans(text: str) -> list[Span]:
    """All personal data of a text, by kind as in ``KINDS``, then by start.

    Further kinds are dropped where they overlap a base kind.
    """
    spans = list(proposed_spans(text))
    base = [s for s in spans if s.kind in BASE_KINDS]
    taken = bytearray(len(text)) if len(base) < len(spans) else b""
    for s in base if taken else ():
        taken[s.start:s.end] = b"\1" * (s.end - s.start)
    more = [s for s in spans if s.kind not in BASE_KINDS and not any(taken[s.start:s.end])
            and _score(text, s) >= LEAST_SCORE]
    return sorted(base + more, key=lambda s: (KINDS.index(s.kind), s.start))


def mask(text: str) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first."""
    parts, done = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            parts += [text[done:span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join(parts) + text[done:]


def personal_data(text: Column | str) -> Column:
    """The spans of each text as an array of structs; positions count characters
    from 0, ends exclusive.  Null and empty texts have none."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in find_spans(text)] for text in texts])

    return spans(whole_text(text))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text`` and ``n_chars``, if there
    is such a column, counted anew.  Null texts stay null."""
    use_text_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else mask(text) for text in texts], dtype=object)

    clean = docs.withColumn("text", masked("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
