"""Personal data in texts, also where it is disguised, with its place in the source.

E-mail addresses, IP addresses, payment cards and phone numbers are first sought
as written. Then a chain of small rewriting steps undoes disguises: look-alike
letters and invisible characters, digits spelled as words, and "at"/"dot" written
out. Every step keeps each character's place in the source, so what is detected
in the plain version maps back to the disguised characters.

Defined results: a null or empty text has no spans (and stays null when masked);
texts are read whole, in time that grows with their length; repeated rows are
treated alike; other columns pass through.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.spans import SPAN_ARRAYS, Layer, Span, add_hidden, span_count, span_frame, span_list, spans_column

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like the Latin letters below them.
LOOK_ALIKES = str.maketrans("авеіјкмнорѕстухАВЕІЈКМНОРЅСТУХαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                            "aBeijkmHopscTyxABEIJKMHOPSCTYXaeikvoptuxABEZHIKMNOPTYX")
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
#: Mathematical letters that Unicode keeps outside the block of the others.
LETTERLIKE = "ℂℊℋℌℍℎℐℑℒℕℙℚℛℜℝℤℨℬℭℯℰℱℳℴ"
FOREIGN = re.compile("[" + "".join(map(chr, LOOK_ALIKES)) + INVISIBLE + LETTERLIKE + r"\uff01-\uff5e\u0660-\u0669\u06f0-\u06f9\u0966-\u096f\U0001d400-\U0001d7ff]")
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}
DIGIT_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
SPELLED = re.compile(rf"(?<![a-z0-9]){DIGIT_WORD}(?:[ ,.-]{{1,2}}(?:{DIGIT_WORD}|[0-9]+)(?![a-z]))+", re.I | re.A)
#: Any number of spelled digits; full stops between them may divide an IP address and stay.
SPELLED_PART = re.compile(rf"(?<![a-z0-9]){DIGIT_WORD}(?:[ ,-]{{1,2}}(?:{DIGIT_WORD}|[0-9]+)(?![a-z]))*(?![a-z@])", re.I | re.A)
#: What makes a single digit word part of a number: digits, digit words or a disguised dot beside it.
NUMBER_BEFORE = re.compile(rf"(?:[0-9]|(?<![a-z]){DIGIT_WORD})[ ,.-]{{1,2}}\Z|(?:(?<![a-z])dot|[(\[{{<]\s?\.)\s?[)\]}}>]?\s?\Z", re.I | re.A)
NUMBER_AFTER = re.compile(rf"[ ,.-]{{1,2}}(?:[0-9]|{DIGIT_WORD}(?![a-z]))|\s?(?:[(\[{{<]\s?(?:dot|\.)\s?[)\]}}>]|dot(?![a-z]))", re.I | re.A)
PLUS = re.compile(r"(?<![a-z])plus (?=[0-9])", re.I | re.A)
BRACKETED = re.compile(r"[(\[{<]\s?(?:at|dot|\.)\s?[)\]}>]", re.I | re.A)
AT = re.compile(r"\s?[(\[{<]\s?at\s?[)\]}>]\s?| at (?=[a-z0-9-]+(?:\s?[(\[{<]\s?dot\s?[)\]}>]\s?| dot )[a-z])", re.I | re.A)
DOT = re.compile(r"\s?[(\[{<]\s?(?:dot|\.)\s?[)\]}>]\s?|(?<=[a-z0-9]) dot (?=[a-z0-9])", re.I | re.A)


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def emails(text: str) -> list[tuple[str, int, int]]:
    """Addresses from left to right; each "@" is tried once, so long runs of letters stay cheap."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAILBOX:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            found.append(("email", start, m.end()))
        done = m.end() if m else at + 1
        at = text.find("@", done)
    return found


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """All identifiers as written, by kind and start."""
    found = emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() > 12 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def plain_character(m: re.Match) -> str:
    """A look-alike's Latin letter, a foreign digit's ASCII digit, nothing for an invisible character."""
    character = m[0]
    if character in INVISIBLE:
        return ""
    if ord(character) in LOOK_ALIKES:
        return character.translate(LOOK_ALIKES)
    digit = unicodedata.digit(character, None)
    return unicodedata.normalize("NFKC", character).translate(LOOK_ALIKES) if digit is None else str(digit)


def spelled_digits(m: re.Match) -> str | None:
    parts = re.findall(r"[a-z]+|[0-9]+", m[0].lower())
    return "".join(DIGIT_WORDS.get(p, p) for p in parts) if len(parts) > 2 else None


def spelled_part(m: re.Match) -> str | None:
    parts = re.findall(r"[a-z]+|[0-9]+", m[0].lower())
    if len(parts) == 1 and not NUMBER_AFTER.match(m.string, m.end()) and not NUMBER_BEFORE.search(m.string[max(0, m.start() - 10):m.start()]):
        return None
    return "".join(DIGIT_WORDS.get(p, p) for p in parts)


def undisguise(text: str) -> list[Layer]:
    """The text in plain writing, each character with its place in the source.

    A short digit word beside a number may belong to it or not, so there is a
    second reading where such words are digits too.
    """
    layer = Layer.of(text)
    if not text.isascii():
        layer = layer.rewrite(FOREIGN, plain_character)
    readings = [layer.rewrite(SPELLED, spelled_digits), layer.rewrite(SPELLED_PART, spelled_part)]
    if readings[0].text == readings[1].text:
        readings.pop()
    return [plain_signs(r) for r in readings]


def plain_signs(layer: Layer) -> Layer:
    """Plus signs, "at" and "dot" that were written out."""
    layer = layer.rewrite(PLUS, lambda m: "+")
    if BRACKETED.search(layer.text) or " dot " in layer.text.lower():
        layer = layer.rewrite(AT, lambda m: "@").rewrite(DOT, lambda m: ".")
    return layer


def find_spans(text: str | None) -> list[Span]:
    """Spans of personal data, by kind and start."""
    if not text:
        return []
    base = [(*s, True) for s in identifiers(text)]
    hidden = []
    for layer in undisguise(text):
        for kind, start, end in identifiers(layer.text) if layer.text != text else ():
            low, high = layer.source(start, end)
            if text[low:high] != layer.text[start:end]:
                hidden.append((kind, low, high))
    return sorted(add_hidden(base, hidden), key=lambda s: (KINDS.index(s[0]), s[1]))


def masked(text: str | None) -> str | None:
    """The text with each piece of personal data replaced by its kind in brackets."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def with_spans(docs: DataFrame, name: str = "spans", text: str = "text") -> DataFrame:
    """Add a column of spans: structs of kind, start, end and base (found as written)."""
    def spans_of(texts: pd.Series) -> pd.DataFrame:
        return span_frame(map(find_spans, texts))

    return docs.withColumn(name, F.pandas_udf(spans_of, SPAN_ARRAYS)(F.col(text))).withColumn(name, spans_column(F.col(name)))


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with personal data masked in the text."""
    def mask_texts(texts: pd.Series) -> pd.Series:
        return texts.map(masked)

    return docs.withColumn(text, F.pandas_udf(mask_texts, "string")(F.col(text)))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of a folder's ``documents`` table."""
    docs = with_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    spans = F.col("spans")
    return docs.select("doc_id", *(span_count(spans, k).alias(f"n_{k}") for k in KINDS),
                       F.sha2(span_list(spans, base_only=True), 256).alias("base_sha256"), span_list(spans).alias("spans"))
