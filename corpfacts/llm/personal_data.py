"""Personal data in texts, plain or disguised, with places in the original text.

Plain identifiers are found by patterns.  For disguised ones a transducer rewrites a
copy of the text (look-alike characters, spelled digits, "at" and "dot") and remembers
where each character came from; what the same patterns find in the copy is mapped back.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpfacts.llm.jobs import documents, map_batches, small_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789"))
# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕАВЕКМНОРСТХІЈЅοΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsABEKMHOPCTXIJSoABEZHIKMNOPTYX"))
# Full-width forms of ASCII.
LOOK_ALIKES |= {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}

_TO_LATIN = str.maketrans(LOOK_ALIKES)

_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_SPELLED = rf"\b{_WORD}(?:[ -]{_WORD}){{6,}}\b"
# An address read out: four numbers of up to three digits with "dot" between them.
_SPELLED_PART = rf"{_WORD}(?:[ -]{_WORD}){{0,2}}"
_SPELLED_IP = rf"\b{_SPELLED_PART}(?: dot {_SPELLED_PART}){{3}}\b"
_AT = r"\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?"
_DOT = r"\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?"
# name at host dot org, with at least one spelled dot behind the "at".
_SPOKEN = r"(?<=[a-z0-9]) at (?=[a-z0-9-]+(?: dot [a-z0-9-]+)+\b)"
_SPOKEN_DOT = r"(?<=[a-z0-9]) dot (?=[a-z0-9])"
_DISGUISES = re.compile(
    rf"(?P<plus>\bplus (?={_SPELLED}))|(?P<digits>{_SPELLED_IP}|{_SPELLED})|(?P<at>{_AT}|{_SPOKEN})"
    rf"|(?P<dot>{_DOT}|{_SPOKEN_DOT})", re.IGNORECASE)
_SPELLED_SIGN = re.compile(rf"{_WORD}|dot", re.IGNORECASE)
_SIGNS = DIGIT_WORDS | {"dot": "."}
_HINT = re.compile(rf"[\[({{<]\s?(?:at|@|dot|\.)\s?[\])}}>]| dot |\b{_WORD}(?:[ -]{_WORD}){{6}}", re.IGNORECASE)
_ALIKE_HINT = re.compile("[" + "".join(map(re.escape, LOOK_ALIKES)) + "]")


def _emails(text: str) -> Iterator[Span]:
    """Matches of the address pattern, found from their @ so that long words cost no time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """(kind, start, end) of undisguised identifiers, by kind and start."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(("phone", *match.span()))
    return found


class Clear:
    """A text without disguises that knows where its characters came from.

    Look-alikes are replaced one for one and keep their places, so only the other changes
    are remembered: three numbers for each sign that stands for several characters.
    """

    def __init__(self, text: str):
        alike = text if text.isascii() else text.translate(_TO_LATIN)
        parts, last, length = [], 0, 0
        self.places, self.starts, self.ends = array("q"), array("q"), array("q")
        for match in _DISGUISES.finditer(alike):
            parts.append(alike[last:match.start()])
            length += match.start() - last
            last = match.end()
            if match.lastgroup == "digits":
                signs = ((_SIGNS[word[0].lower()], match.start() + word.start(), match.start() + word.end())
                         for word in _SPELLED_SIGN.finditer(match[0]))
            else:
                signs = (({"plus": "+", "at": "@", "dot": "."}[match.lastgroup], *match.span()),)
            for sign, start, end in signs:
                parts.append(sign)
                self.places.append(length)
                self.starts.append(start)
                self.ends.append(end)
                length += 1
        parts.append(alike[last:])
        self.text = "".join(parts)

    def source(self, place: int) -> tuple[int, int]:
        """Start and end in the original text of the character at ``place``."""
        at = bisect_right(self.places, place) - 1
        if at < 0:
            return place, place + 1
        if self.places[at] == place:
            return self.starts[at], self.ends[at]
        start = self.ends[at] + place - self.places[at] - 1
        return start, start + 1


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show in full only once disguises are undone.

    One that a plain identifier of its kind covers is left out.  One that is plain in part,
    as an address with a single disguised character, is given whole.
    """
    if not _HINT.search(text) and (text.isascii() or not _ALIKE_HINT.search(text)):
        return []
    clear = Clear(text)
    # Plain identifiers of one kind never overlap, so only the last to start by then can cover another.
    taken = {kind: sorted(span[1:] for span in plain if span[0] == kind) for kind in KINDS}
    found = []
    for kind, start, end in plain_spans(clear.text):
        first, last = clear.source(start)[0], clear.source(end - 1)[1]
        before = bisect_right(taken[kind], first, key=itemgetter(0))
        if not before or taken[kind][before - 1][1] < last:
            found.append((kind, first, last))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}"
                    for kind, start, end in sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:])))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            plain = plain_spans(text)
            counts = [sum(span[0] == kind for span in plain) for kind in KINDS]
            rows.append((*counts, _joined(plain), _joined(plain + disguised_spans(text, plain))))
        columns = list(zip(*rows)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(values, pa.int64()) for values in columns[:4]),
             *(pa.array(values, pa.string()) for values in columns[4:])],
            ["id", *(f"n_{kind}" for kind in KINDS), "plain", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_email, n_ip, n_card, n_phone, plain, spans) for every row of ``docs``.

    The numbers count plain identifiers.  ``plain`` lists these and ``spans`` all, as
    kind:start:end in characters of the original text.  Null and empty texts have none;
    repeated rows and null ids stay; other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, _find, "id long, n_email long, n_ip long, n_card long, n_phone long, "
                                    "plain string, spans string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document, with a digest of the plain ones."""
    return find_personal_data(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone",
        F.sha2("plain", 256).alias("base_sha256"), "spans")
