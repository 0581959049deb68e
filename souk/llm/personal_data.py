"""Finding and masking personal data: addresses, numbers, accounts and secrets.

One pass of an Aho-Corasick automaton finds anchors: at-signs, digits side by side,
schemes and words such as ``password``. Around an anchor, a parser of its kind takes
the characters that such an item can hold and checks what it finds there. Text
without anchors is never looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souk.llm.words import text_slices

DIGITS = "0123456789"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = "spans array<struct<kind: string, start: int, stop: int>>"


def _small_parts(found: re.Match) -> bool:
    return all(len(part := n.lstrip("0")) <= 3 and int(part or 0) <= 255 for n in found[0].split("."))


def _is_card(found: re.Match) -> bool:
    digits = [int(c) for c in found[0] if c in DIGITS]
    if not 12 <= len(digits) <= 19:
        return False
    return sum(digits[-1::-2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2]) % 10


def _is_phone(found: re.Match) -> bool:
    return 9 <= sum(c in DIGITS for c in found[0]) <= 15


# Letters and digits of an IBAN by country.
ACCOUNT_SIZES = {entry[:2]: int(entry[2:]) for entry in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 "
    "FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LI21 LT20 LU20 "
    "LV21 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SE24 SI19 SK24 SM27 "
    "TN24 TR26 UA29 VA22 VG24 XK20").split()}


def _account_end(found: re.Match) -> int:
    """Where an IBAN ends, or 0 if there is none: the whole number leaves 1 when divided by 97.

    The words behind it can look like more of it. It has its country's length; for
    other countries, it goes up to the last word with which the check digits fit.
    """
    value = found["value"]
    size = ACCOUNT_SIZES.get(value[:2].upper())
    for stop in [word.end() for word in re.finditer("[^ ]+", value)][::-1]:
        plain = value[:stop].replace(" ", "").upper()
        if (len(plain) == size if size else len(plain) >= 15) and int(
                "".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return found.start("value") + stop
    return 0


@dataclass(frozen=True)
class Kind:
    """What starts a search (anchors), which characters an item can hold, and what it must look like."""

    anchors: tuple[str, ...]
    held: frozenset
    form: re.Pattern
    valid: Callable[[re.Match], bool] = lambda found: True
    end: Callable[[re.Match], int] = re.Match.end


def _cues(*words: str) -> tuple[str, ...]:
    """The words in every mix of upper and lower case."""
    return tuple("".join(form) for w in words for form in product(*(sorted({c, c.upper()}) for c in w)))


_PLAIN = LETTERS + DIGITS
KINDS = {
    "email": Kind(("@",), frozenset(_PLAIN + "._%+-@"),
                  re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")),
    "ip": Kind(tuple(f"{a}.{b}" for a in DIGITS for b in DIGITS), frozenset(DIGITS + "."),
               re.compile(r"[0-9]+(?:\.[0-9]+){3}"), _small_parts),
    "card": Kind(tuple(a + gap + b for a in DIGITS for gap in ("", " ", "-") for b in DIGITS),
                 frozenset(DIGITS + " -"), re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": Kind(tuple("+" + a for a in DIGITS), frozenset(DIGITS + "+ ().-"),
                  re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
    # A web address that carries a user's name or password.
    "login": Kind(("://",), frozenset(_PLAIN + "+.-:/_%~!$&'*,;=@?#"),
                  re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^/@?#]+@[^/@?#]+")),
    "account": Kind(_cues("iban"), frozenset(_PLAIN + " :"),
                    re.compile(r"(?i:iban)[ :]+(?=(?P<value>[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30})(?![A-Za-z0-9]))"),
                    lambda found: _account_end(found) > 0, _account_end),
    "secret": Kind(_cues("token", "password", "secret", "api_key", "apikey"), frozenset(_PLAIN + "_-+/.= :\"'"),
                   re.compile(r"(?i:token|password|secret|api_?key)[\"']? ?[:=] ?[\"']?(?=[^ ]*[0-9])[A-Za-z0-9_+/.-]{12,}")),
}


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    anchors: dict[str, list[str]] = {}
    for name, kind in KINDS.items():
        for anchor in kind.anchors:
            anchors.setdefault(anchor, []).append(name)
    automaton = ahocorasick.Automaton()
    for anchor, names in anchors.items():
        automaton.add_word(anchor, (len(anchor), tuple(names)))
    automaton.make_automaton()
    return automaton


def find_items(text: str) -> list[tuple[int, int, str]]:
    """Start, stop (exclusive) and kind of the personal data in ``text``, by start and order of kinds."""
    found, seen = [], dict.fromkeys(KINDS, 0)
    for last, (size, names) in _automaton().iter(text):
        for name in names:
            if last < seen[name]:
                continue
            kind = KINDS[name]
            start, stop = last - size + 1, last + 1
            while start > seen[name] and text[start - 1] in kind.held:
                start -= 1
            while stop < len(text) and text[stop] in kind.held:
                stop += 1
            seen[name] = stop
            while item := kind.form.search(text, start, stop):
                start = item.end()
                if kind.valid(item):
                    start = kind.end(item)
                    found.append((item.start(), start, name))
    order = list(KINDS)
    return sorted(found, key=lambda item: (item[0], order.index(item[2])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in ``document`` and the personal data of its ``text`` in ``spans``.

    A span has a ``kind``, and ``start`` and ``stop`` (exclusive) in characters; spans
    are ordered by start, then kind: email, ip, card, phone, login, account, secret.
    Spans of one kind never overlap, those of different kinds may. A null or empty
    text has none. Rows are handled one by one, so repeated ones give the same.
    """
    out = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), "text")
    schema = StructType([out.schema["document"], *StructType.fromDDL(SPANS)])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            for part, texts in text_slices(batch):
                spans = [[{"kind": k, "start": a, "stop": b} for a, b, k in find_items(t.decode())] for t in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, kind)], ["document", "spans"])

    return out.mapInArrow(look, schema)


def masked(text: str, spans: list) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping ones by the first's."""
    kept, at = [], 0
    for span in spans:
        if span["start"] >= at:
            kept += [text[at:span["start"]], f"<{span['kind']}>"]
        at = max(at, span["stop"])
    return "".join([*kept, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; other texts and columns stay as they are."""
    mask = F.udf(masked, "string", useArrow=True)
    found = F.size("spans") > 0
    text = F.when(found, mask(F.when(found, F.col("document.text")).otherwise(""), "spans")).otherwise(F.col("document.text"))
    return (find_personal_data(docs)
            .select(F.col("document").withField("text", text).alias("document")).select("document.*"))
