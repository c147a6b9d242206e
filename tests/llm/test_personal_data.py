"""All addresses and numbers in this module are synthetic; the card numbers are well-known test numbers."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextpick.llm import queries
from nextpick.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    find_spans,
    mask_personal_data,
    masked,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"ab@.-+_ ()019\n",
    "255",
    "256",
    "1.2.3.4",
    "x@y.z",
    CARD_NUMBER,
    "+1 555",
    " at ",
    " dot ",
    "[at]",
    "one",
    "５",
]


def extract_digits(found):
    return [int(character) for character in found if character.isdigit()]


def is_card(found):
    reversed_digits = extract_digits(found)[::-1]
    checksum = sum(
        sum(extract_digits(str(digit * (1 + index % 2))))
        for index, digit in enumerate(reversed_digits)
    )
    return 16 <= len(reversed_digits) <= 19 and checksum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 8 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert len({span[:3] for span in spans}) == len(spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo(AT)mail.example(Dot)org"),
        ("email", "jo dot smith at example dot org"),
        ("email", "jo @ example.org"),
        ("email", "j\u043e@ex\u0430mple.\u043erg"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "𝐣𝐨\u200b@\u200bexample {dot} org"),
        ("email", "jo arroba example punto org"),
        ("email", "jo [arobase] mail point example point org"),
        ("email", "jo (at) example (Punkt) org"),
        ("ip", "uno nueve dos punto cero punto dos punto siete"),
        ("card", "vier, eins, eins, eins 1111 1111 1111"),
        ("phone", "plus trois trois un Zéro zéro 00 00 fünf-null"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "١٩٢.٠.٢.٧"),
        ("card", "four one one one 1111-1111 One One One One"),
        ("card", "４１１１\u00a01111\u20131111 111\u200d1"),
        ("phone", "plus one (five five five) 010-f\u043eur four four four"),
    ],
)
def test_detects_obfuscated_pii_at_exact_offsets(kind, disguise):
    prefix = "😀 two\u200b cats [dot] wrote:  "
    suffix = ", and nine left"
    assert find_spans(prefix + disguise + suffix) == [
        (kind, len(prefix), len(prefix + disguise), True)
    ]


@pytest.mark.parametrize(
    "after",
    [" one day", ". Two rang", " un jour", " point taken", ", at this point we left"],
)
@pytest.mark.parametrize(
    ("plain", "tag"), [("+1 555 010 4444", "<PHONE>"), ("jo@example.org", "<EMAIL>")]
)
def test_common_word_after_pii_is_not_masked(plain, tag, after):
    assert masked(f"Try {plain}{after}") == f"Try {tag}{after}"


@pytest.mark.parametrize(
    "text",
    [
        "sold at example.org",
        "meet at noon. One or two came",
        "someone phoned",
        "a polka dot dress",
        "1.2.3.256",
        "ſix",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert find_spans(text) == [] and masked(text) == text


def test_overlapping_spans_are_masked_as_one():
    assert masked(f"j\u043ehn@1.2.3.4, {CARD_NUMBER}.") == "<EMAIL>, <CARD>."


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "a@",
        "@a.b",
        "+1 ",
        " ",
        " at a",
        "(",
        "one ",
        "a\u200b",
        "a dot ",
    ],
)
def test_repetitive_text_takes_linear_time(unit):
    start = time.process_time()
    find_spans(unit * 200_000)
    assert time.process_time() - start < 10


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(100_000, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x@y.z"),
        (None, "x@y.z"),
        (9, f"{long_text} 10.0.0.1"),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, "documents", rows), "spans"
    )
    spans_df = find_personal_data(docs_df).selectExpr("doc_id", "inline(spans)")
    ip_span = (9, "ip", len(long_text) + 1, len(long_text) + 9, False)
    assert_same_rows(spans_df, [*[(None, "email", 0, 5, False)] * 2, ip_span])
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "<EMAIL>"),
        (None, "<EMAIL>"),
        (9, f"{long_text} <IP>"),
    ]
    assert_same_rows(mask_personal_data(docs_df).select("doc_id", "text"), expected)
    assert find_personal_data(create_corpus_df(spark, "documents", [])).collect() == []


def test_personal_data_spans_query_matches_reference(spark, medium_dir):
    expected = []
    for row in read_table_rows(medium_dir, "documents"):
        spans = reference_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, medium_dir), expected)
