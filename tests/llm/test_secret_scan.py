"""Tests for the secret scanner's combined automaton against Python regexes. All credentials here are fake."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    kept_its_own_columns,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
)
from wakeline.llm.automata import Automaton
from wakeline.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)

RULES = BASE_RULES + FORMAT_RULES
FRAGMENTS = (
    "token TOKEN passwd Api_Key apikey secret = = : \" ' AKIA ABCDEFGH12 0123456789ab abc x. é 😀 \n "
    "ghp_ xoxb- eyJab.eyJcd. :// user:pw@"
).split(" ") + [" ", "Bearer "]


def plain_scan(text, whole_matches=()):
    matches = [
        (
            match.start(0 if rule in whole_matches else "secret"),
            rule_index,
            rule.kind,
            match.end("secret"),
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"(?:{rule.after})(?P<secret>{rule.pattern})", text or "", re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_scanner_matches_per_rule_regexes_on_random_texts():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 120))) for _ in range(3000)
    ]
    expected = list(map(plain_scan, texts))
    assert SecretScanner(RULES).scan([text.encode() for text in texts]) == expected
    assert (
        len({kind for matches in expected for kind, _, _ in matches}) >= len(RULES) - 1
    )


def test_equivalent_patterns_minimize_to_same_state_count():
    sizes = {
        len(Automaton.anchored(pattern).transitions)
        for pattern in ("(a|b)*abb", "[ab]*ab{2}", "(b*a)+bb")
    }
    assert sizes == {5}


def test_vectorized_scan_matches_sequential_scan_with_long_range_state():
    automaton = Automaton.of_starts(["a(bb)*c", "b{2,4}a?"])
    data = np.frombuffer(b"c" + b"b" * 700 + b"ac" + b"b" * 301 + b"a", np.uint8)
    state = automaton.start
    assert automaton.states(data).tolist() == [
        state := automaton.transitions[state, byte] for byte in data
    ]


@pytest.mark.parametrize("pattern", [r"\bkey", r"(a)\1", r"a+?", r"a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises((re.error, ValueError)):
        SecretScanner([SecretRule("odd", pattern)])


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 200_000)
    key = "-----BEGIN PRIVATE KEY-----\nAAAA\n-----END PRIVATE KEY-----"
    cases = [
        (1, f'é😀 token = "{"ab" * 12}" end', 'é😀 token = "[assign]" end'),
        (2, "token=token = abcdefgh", "token=token = abcdefgh"),
        (
            3,
            f"AKIA{'Z' * 15} AKIA{'Z' * 16} {'f' * 23}",
            f"AKIA{'Z' * 15} [access] {'f' * 23}",
        ),
        (4, f"{long_text} {key}", f"{long_text} [private_key]"),
        (5, "", ""),
        (None, None, None),
        (None, None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "secrets"
    )
    result = find_secrets(docs).withColumn("masked", redact_secrets("text")).collect()
    assert normalize_rows(
        (row.doc_id, row.secrets, row.masked) for row in result
    ) == normalize_rows(
        (doc_id, plain_scan(text), masked) for doc_id, text, masked in cases
    )
    assert all(map(kept_its_own_columns, result))
    assert find_secrets(documents(spark, [])).collect() == []
