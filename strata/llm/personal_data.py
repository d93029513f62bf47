"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Four basic kinds (e-mail and IP addresses, card and international phone
numbers) are found by their patterns alone: matches of one kind never overlap,
and one that fails its length or checksum test is dropped.  Those spans always
stay.  Scored proposals come on top: numbers inside a longer run that failed as
a whole, bank accounts (IBAN, mod 97), and national phone and social security
numbers, which only count next to a word that explains them.  A scored span
never overlaps a basic one.

Every search is linear in the length of a text, whatever it holds.  A null text
reads as empty and has no spans; repeated rows each give their own result, a
null id stays null, and other columns of the documents are not read.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.hashing import text_batches
from strata.llm.tokens import texts_of

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
LEAST_SCORE = 0.6
#: Code points before and after a span in which context words count.
CONTEXT = 40

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
NUMBER = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Length of an IBAN by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27,
    "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24,
    "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TR": 26,
}


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of one find; basic ones have a score of 1."""

    start: int
    end: int
    kind: str
    score: float
    basic: bool


def digits_of(text: str) -> str:
    return "".join(c for c in text if c in string.digits)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether the check digits of an IBAN (without blanks) are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Every ``@`` with a domain after it and a local part that no earlier match took."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        free = at + 1
        if domain and start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Groups of four dotted numbers up to 255, counted from the start of each dotted run."""
    for run in DOTTED.finditer(text):
        parts, at = run.group().split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            size = sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in four):
                yield at, at + size
            at += size + 1


def is_card(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(digits: str) -> bool:
    return 9 <= len(digits) <= 15


@dataclass(frozen=True)
class Proposal:
    """A scored kind: ``prior`` is what its pattern and checksum are worth without context.

    ``confirmed`` returns where the confirmed part of a match ends, 0 if nothing holds.
    """

    kind: str
    pattern: re.Pattern
    confirmed: Callable[[re.Match], int]
    prior: float
    words: re.Pattern


def _iban_end(match: re.Match) -> int:
    """End of the account number that starts a match, or 0 where country, length or check digits are wrong."""
    size, taken = IBAN_LENGTHS.get(match.group()[:2], 0), 0
    for i, c in enumerate(match.group()):
        taken += c != " "
        if taken == size:
            account = match.group()[:i + 1].replace(" ", "")
            rest = match.string[match.start() + i + 1:match.start() + i + 2]
            return match.start() + i + 1 if not rest.isalnum() and passes_mod97(account) else 0
    return 0


def _card_end(match: re.Match) -> int:
    digits = digits_of(match.group())
    return match.end() if digits[0] in "3456" and is_card(digits) else 0


def _phone_end(match: re.Match) -> int:
    return match.end() if is_phone(digits_of(match.group())) else 0


def _ssn_end(match: re.Match) -> int:
    area, group, serial = match.group().split("-")
    return match.end() if area not in ("000", "666") and area[0] != "9" and group != "00" and serial != "0000" else 0


PROPOSALS = (
    Proposal("card", re.compile(r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
                                r"|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])"),
             _card_end, 0.7, re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b", re.I)),
    Proposal("phone", re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,4}(?![0-9])"),
             _phone_end, 0.7, re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I)),
    Proposal("phone", re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
             _phone_end, 0.4, re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I)),
    Proposal("iban", re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}"),
             _iban_end, 0.9, re.compile(r"\b(?:iban|account|konto|compte|cuenta)\b", re.I)),
    Proposal("ssn", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
             _ssn_end, 0.4, re.compile(r"\b(?:ssn|social security|tax id)\b", re.I)),
)
FOR_CONTEXT = 0.3
#: Words that name other long numbers; they lower the score of any proposal.
OTHER_NUMBERS = re.compile(r"\b(?:isbn|order|invoice|version|serial|tracking|part no)\b", re.I)
AGAINST_CONTEXT = 0.3


def basic_spans(text: str) -> list[Span]:
    """The four basic kinds, in the order of their starts."""
    found = [Span(start, end, "email", 1.0, True) for start, end in emails(text)]
    if DIGIT.search(text):
        found += [Span(start, end, "ip", 1.0, True) for start, end in ip_addresses(text)]
        found += [Span(*m.span(), "card", 1.0, True) for m in NUMBER.finditer(text)
                  if m.end() - m.start() >= 12 and is_card(digits_of(m.group()))]
        found += [Span(*m.span(), "phone", 1.0, True) for m in PHONE.finditer(text) if is_phone(digits_of(m.group()))]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def scored_spans(text: str, taken: list[Span], least_score: float = LEAST_SCORE) -> list[Span]:
    """Proposals that reach ``least_score`` and overlap neither ``taken`` nor each other; earlier kinds go first."""
    if not DIGIT.search(text):
        return []
    covered = bytearray(len(text))
    for span in taken:
        covered[span.start:span.end] = b"\1" * (span.end - span.start)
    found = []
    for proposal in PROPOSALS:
        for match in proposal.pattern.finditer(text):
            start, end = match.start(), proposal.confirmed(match)
            if not end or 1 in covered[start:end]:
                continue
            around = f"{text[max(0, start - CONTEXT):start]} | {text[end:end + CONTEXT]}"
            score = proposal.prior
            score += FOR_CONTEXT if proposal.words.search(around) else 0
            score -= AGAINST_CONTEXT if OTHER_NUMBERS.search(around) else 0
            if score >= least_score:
                found.append(Span(start, end, proposal.kind, min(1.0, round(score, 3)), False))
                covered[start:end] = b"\1" * (end - start)
    return found


def find_spans(text: str, least_score: float = LEAST_SCORE) -> list[Span]:
    """All personal data of a text, by start, then kind."""
    basic = basic_spans(text)
    return sorted(basic + scored_spans(text, basic, least_score), key=lambda s: (s.start, KINDS.index(s.kind)))


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with each run of overlapping spans replaced by the kind of its first one, as ``[email]``."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()),
                       ("basic", pa.bool_())])
SPANS = "array<struct<kind string, start int, end int, score double, basic boolean>>"


def find_personal_data(docs: DataFrame, least_score: float = LEAST_SCORE, with_text: bool = False) -> DataFrame:
    """(doc_id, spans) of every document; ``with_text`` adds its text with the spans masked."""
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(SPAN_TYPE))]
                       + [("text", pa.string())] * with_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans, texts = [], [], []
            for doc_id, text in texts_of(iter([batch])):
                found = find_spans(text, least_score)
                ids.append(doc_id)
                spans.append([{"kind": s.kind, "start": s.start, "end": s.end, "score": s.score, "basic": s.basic}
                              for s in found])
                if with_text:
                    texts.append(mask_spans(text, found))
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "spans": spans} | ({"text": texts} if with_text else {}),
                                             schema=schema)

    return (text_batches(docs).select("doc_id", "text")
            .mapInArrow(run, f"doc_id long, spans {SPANS}" + (", text string" if with_text else "")))
