import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.compare import rows_of
from tests.llm.corpus import table
from wattledger.llm import jobs
from wattledger.llm.trigram_query import MATCH_ALL, build_trigram_query

# All credentials here are fake test data.
HEX = "0123456789abcdef"
TEXTS = [
    f'😀é token = "{HEX}" and API_KEY:abcdefghijkl, passwd=abcdefghijk',
    'token=secret="hiddenbehindtheshortone" ſecret=abcdefghijklmnop',
    f"AKIA{'A' * 13} AKIA{'B' * 14} akia{'c' * 14} {HEX[:15]} {HEX.upper()}",
    f"ghp_{'x' * 36} xoxb-0000000000 sk_live_{'y' * 16} Bearer {'z' * 20} db://me:pw@host",
    "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END eyJaaaaaaaa.eyJbbbbbbbb.cccccccc",
    "tok oke ken: has the trigrams but no secret",
    " ".join(f"{'filler ' * (n % 50)}{n:016x}" for n in range(3000)),
    "",
    None,
]
ROWS = [*enumerate(TEXTS), (-1, TEXTS[0]), (63, TEXTS[2]), (None, TEXTS[3])]
ROWS += [(0, "the same id, but clean"), (1, TEXTS[1])]


def brute_force_scan(text, rules):
    spans = [
        (start, rank, f"{kind}:{start}:{end}")
        for rank, (kind, pattern, group, min_length, whole_match) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
        for start, end in [match.span(0 if whole_match else group)]
    ]
    return ",".join(span for *_, span in sorted(spans))


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.operator == "&" else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{16,}", "abc|d", "(abc)?", "ab.cd", r"\p{L}abc"]
)
def test_pattern_without_required_trigrams_returns_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_query_handles_alternation_and_optional_parts():
    query = build_trigram_query(r"(?i)Api_?Key\s+(foo|bar)+")
    assert matches_query(query, "APIKEY foo") and matches_query(query, "bar api_key")
    assert not matches_query(query, "apikey baz") and not matches_query(
        query, "api key foo"
    )


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "abc", "[ab]", "[^a]", ".", r"\b"]),
    lambda inner: st.one_of(
        st.tuples(inner, inner).map("".join),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    PATTERNS, st.lists(st.sampled_from(["a", "B", "b", "ab", "abc", " "]), max_size=8)
)
def test_trigram_query_has_no_false_negatives(pattern, fragments):
    query = build_trigram_query(pattern)
    assert all(
        matches_query(query, match[0])
        for match in re.finditer(pattern, "".join(fragments))
    )
