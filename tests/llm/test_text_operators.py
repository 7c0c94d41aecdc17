"""Quality votes, personal data, secrets and URL rules."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import io
import random
import re
import tarfile
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from campusflow.llm import pii, quality, secrets, url_rules
from tests.llm.rows import documents, empty, prose


def test_counts():
    text = "a b c a b c\n# x\n# x\n\n"
    words, chars, symbols, lines, repeated, *_ = quality.count_text(text)
    assert (words, chars, symbols, lines, repeated) == (10, 10, 2, 1, 6)
    assert quality.count_text(None)[:5] == (0,) * 5


def test_votes_tell_junk_from_prose(spark):
    junk = {1: lambda s: " ".join(w + "%%%" for w in prose(s, 90).split()), 2: lambda s: prose(s, 90).upper() + "!",
            3: lambda s: "\n".join([prose(s, 12)] * 9)}
    rows = [(n, junk[n % 10](n) if n % 10 in junk else prose(n, 120)) for n in range(300)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    right = sum((n in kept) == (n % 10 not in junk) for n in range(300))
    assert right >= 290


def test_quality_keeps_columns_and_takes_odd_rows(spark):
    docs = documents(spark)
    assert quality.keep_good(docs).schema == docs.schema
    assert quality.judge(docs).count() == docs.count()
    assert quality.keep_good(empty(spark)).count() == 0


# Addresses, numbers and credentials below are made up for the tests.
@pytest.mark.parametrize("text, kinds", [
    ("write to ann.b@mail.example.com now", ["email"]), ("john (at) example.com", ["email"]), ("jo at example dot com", ["email"]),
    ("jоhn@exаmple.com", ["email"]), ("host 10.0.0.255 up", ["ip"]), ("version 10.0.0.256", []), ("4111 1111 1111 1111", ["card"]),
    ("4111 1111 1111 1112", []), ("+1 (555) 010-9999", ["phone"]), ("plus one five five five zero one zero nine nine nine nine", ["phone"]),
    ("we met at noon. dot", []), (None, []), ("", []),
])
def test_personal_data(text, kinds):
    spans = pii.find_spans(text)
    assert [s[0] for s in spans] == kinds
    if kinds:
        assert f"[{kinds[0]}]" in pii.masked(text)
    else:
        assert pii.masked(text) == text


def test_disguised_spans_point_into_the_source():
    text = "x — jo (at) example (dot) com!"
    ((_, start, end, base),) = pii.find_spans(text)
    assert text[start:end] == "jo (at) example (dot) com" and not base


# Addresses and the password are made up for the test.
@pytest.mark.parametrize("text", ["john (dot) smith@example.com", "j\u043ehn@example.com"])
def test_partly_disguised_addresses_are_masked_whole(text):
    assert ("email", 0, len(text), False) in pii.find_spans(text)
    assert pii.masked(f"to {text}, now") == "to [email], now"


# Numbers are made up for the test.
@pytest.mark.parametrize("text, kind", [
    ("192 dot 168 dot one dot one", "ip"), ("one nine two dot one six eight dot 0 dot one two", "ip"), ("10.one.two.three", "ip"),
    ("4111 1111 1111 111 one", "card"), ("4111 1111 1111 11 one one", "card"),
])
def test_single_spelled_digits(text, kind):
    assert pii.masked(f"use {text}, please") == f"use [{kind}], please"


@pytest.mark.parametrize("first", [0x1D41A, 0x1D44E, 0x1D4B6, 0x1D51E, 0x1D552, 0x1D5BA, 0x1D68A])
def test_mathematical_letters(first):
    # The address is made up; a few letters of these alphabets stand elsewhere in Unicode.
    elsewhere = {0x1D455: "ℎ", 0x1D4BA: "ℯ", 0x1D4BC: "ℊ", 0x1D4C4: "ℴ"}
    styled = "".join(elsewhere.get(at := first + ord(c) - 97, chr(at)) if c.isalpha() else c for c in "john@example.com")
    assert pii.masked(f"to {styled}, now") == "to [email], now"


def test_digit_words_beside_numbers_hide_nothing():
    assert pii.masked("\uff14111 1111 1111 1111 one of two@example.com") == "[card] one of [email]"
    assert pii.find_spans("one of the two, or one two three") == []


def test_partly_encoded_secrets_are_found_whole():
    text = "password=abcdef%31%32%33XYZ"
    assert secrets.find_spans(text) == [("assign", 0, 15, True), ("assign", 0, len(text), False)]


PLAIN = "token=abcdef123456"


@pytest.mark.parametrize("wrapped", [
    base64.b64encode(PLAIN.encode()).decode(), quote(quote(PLAIN)), PLAIN.replace("t", "\\u0074", 1),
    base64.b64encode(gzip.compress(base64.b64encode(PLAIN.encode()))).decode(),
])
def test_secrets_below_layers(wrapped):
    text = f"so {wrapped} it is"
    ((kind, start, end, base),) = secrets.find_spans(text)
    assert (kind, base) == ("assign", False) and start == 3 and end <= 3 + len(wrapped)


def archive() -> bytes:
    """A compressed tar file with a made-up secret between incompressible bytes."""
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        for name, data in (("a", random.Random(1).randbytes(500)), ("b", PLAIN.encode())):
            entry = tarfile.TarInfo(name)
            entry.size = len(data)
            tar.addfile(entry, io.BytesIO(data))
    return out.getvalue()


@pytest.mark.parametrize("data", [
    archive(), PLAIN.encode("utf-16"), PLAIN.encode("utf-16-be"), b"\xff\x00" + PLAIN.encode() + b"\x00", b"x" * 50 + b" " + PLAIN.encode() + b" " + b"y" * 40,
])
def test_secrets_in_binary_and_wrapped_base64(data):
    for wrapped in (base64.b64encode(data).decode(), base64.encodebytes(data).decode().strip()):
        text = f"internationalization\n{wrapped}\nThe end"
        ((kind, start, end, base),) = secrets.find_spans(text)
        assert (kind, start, end, base) == ("assign", 21, 21 + len(wrapped), False)


def test_secrets_far_inside_archives():
    secret = b"\n" + PLAIN.encode() + b"\n"
    big = gzip.compress(b"a b " * (17 << 20) + secret)  # 68 MB before the secret
    second = gzip.compress(b"nothing here") + gzip.compress(secret)
    noise = base64.b64encode(random.Random(3).randbytes(9000))
    cut_off = gzip.compress(secret + noise)[:-4000]
    twice = gzip.compress(bz2.compress(secret * 2))
    for data in (big, second, cut_off, twice):
        wrapped = base64.b64encode(data).decode()
        assert secrets.find_spans(f"so {wrapped}") == [("assign", 3, 3 + len(wrapped.rstrip("=")), False)] or \
            secrets.find_spans(f"so {wrapped}") == [("assign", 3, 3 + len(wrapped), False)]


def plain_spans(text):
    """The patterns as stated, without shortcuts."""
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        found += [("assign", *m.span())] if len(m[2]) >= 6 else []
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_digests_of_secrets_equal_the_plain_patterns(spark, tmp_path):
    rng = random.Random(9)
    # Made-up credentials, whole and broken.
    parts = ["password", "Secret", "api_key", "APIKEY", "token", "=", ": ", '"', "'", "abcdef", "x1", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
             "deadbeef" * 3, " ", "\n", "é", "ſecret", "KEY"]
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(1500)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in secrets.secret_spans(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex"))
        written = [f"{kind}:{a}:{b}" for kind, a, b in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row.spans.split(",")) or not written


def test_base64_lines_keep_their_own_places():
    line = base64.b64encode(PLAIN.encode() + b"x").decode()  # no padding
    assert [s[1:3] for s in secrets.find_spans(f"{line}\n{line}")] == [(0, len(line)), (len(line) + 1, 2 * len(line) + 1)]


def test_secrets_as_written():
    assert secrets.find_spans("password: token: abcdefg") == []  # the first match is too short and is not retried
    assert secrets.find_spans("AKIA" + "B" * 16)[0][:3] == ("access", 0, 20)
    assert secrets.find_spans(None) == []


def test_long_texts_take_linear_time():
    for piece in ("a", "1", "@", "1.", "%41", "+1", "token=", "one ", "one dot ", "a\0"):
        pii.find_spans(piece * 200_000)
        secrets.find_spans(piece * 200_000)
    for lines in ("A" * 76 + "\n", "A" * 20 + "\n" + "A" * 30 + "\n"):
        secrets.find_spans(lines * 20_000)


def test_span_columns_on_odd_tables(spark):
    for module in (pii, secrets):
        assert module.with_spans(documents(spark), "found").count() == documents(spark).count()
        assert module.with_spans(empty(spark), "found").count() == 0
    assert pii.mask(documents(spark)).schema == documents(spark).schema


def test_url_rules(spark):
    cases = {
        "http://A.example.ORG/es/1": ("example.org/es/", "block"), "http://example.org/en/12?x": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"), "http://notexample.org/es/": ("org/", "allow"), "http://x.com/de/": ("com/de/", "block"),
        "http://x.com/de": (None, "allow"), "http://x.com/DE/": (None, "allow"), "http://org": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in cases], "url string, judged string")
    got = {r.url: (r["judged_"]["rule"], r["judged_"]["verdict"]) for r in url_rules.judge(pages, url_rules.EXAMPLE_RULES).collect()}
    assert got == cases
    rules = (url_rules.Rule("block", "net", "/a*z/"),)
    one = spark.createDataFrame([("x://b.net/a/b/z/",), ("x://b.net/b/z/",)], "url string")
    assert [r.judged.verdict for r in url_rules.judge(one, rules).collect()] == ["block", "allow"]
    assert url_rules.judge(pages.where(F.lit(False)), rules).count() == 0
