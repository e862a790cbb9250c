"""Periodic runs, repaired conversations and personal data against plain versions. All texts are made up for the tests."""

import hashlib
import random

import pytest

from feedpulse.llm import periodic_runs, personal_data, turn_repair
from tests.llm import brute

# Numbers of test cards, documentation addresses and invented accounts.
PIECES = [
    "1", "25", "256", ".", ".", "@", "@", "+", " ", "-", "a", "é", "%", "_", "(", ")", "://", "\n", "user ", "token = ", "x@y.zz",
    "4111111111111111", "5500 0000 0000 0004", "+1 (743) 555-3824", "127.0.0.1",
]


def periodic_text(rng):
    words = [f"w{rng.randrange(rng.choice([1, 2, 5, 40]))}" for _ in range(rng.choice([0, 3, 12, 40, 120]))]
    for _ in range(rng.randrange(4)):
        if words:
            start = rng.randrange(len(words))
            period = rng.randrange(1, len(words) - start + 1)
            words = words[:start] + words[start : start + period] * rng.randrange(1, 6) + words[start + period :]
    return " \n".join(words[:300])


def test_runs_match_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    texts = [None, "", " \t ", "one", "x " * 2000, *[periodic_text(rng) for _ in range(300)]]
    docs = spark.createDataFrame([(i % 200, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = sorted((r.doc_id, r.n_words, [(x.start, x.period, x.length) for x in r.runs], r.collapsed) for r in periodic_runs.find_periodic_runs(docs).collect())
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute.runs(words)
        dropped = {k for start, period, length in runs for k in range(start + period, start + length)}
        expected.append((i % 200, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert got == sorted(expected)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def test_edits_match_a_search_in_order_of_cost():
    rng = random.Random(1)
    for _ in range(3000):
        codes = "".join(rng.choice("suauaoSUAOx") for _ in range(rng.randrange(10)))
        assert tuple(turn_repair.cheapest_edits(codes)) == brute.cheapest_edits(codes), codes
    long = turn_repair.cheapest_edits("".join(rng.choice("suauaoSUAOx") for _ in range(3000)))
    assert len(long.edits.replace("I", "")) == 3000


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, None, "user", "No number."), (2, 3, "user", "Why?"), (2, 5, "assistant", " "), (2, 5, "assistant", "So."), (2, 5, "assistant", "So."),
        (3, 1, None, None),
        (4, 1, "user", "One?"), (4, 2, "tool", "Two."),
        (None, 1, "user", "Whose?"), (None, 2, "assistant", "Nobody's."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    got = {r.conv_id: r for r in turn_repair.repair_report(turns).collect()}
    repaired = {
        1: "system:Be kind.\nuser:Hi!\nassistant:Hello.", 2: "user:Why?\nassistant:So.", 3: "", 4: "user:One?\nassistant:Two.", None: "user:Whose?\nassistant:Nobody's."
    }
    audits = {1: "KKK", 2: "DKDKD", 3: "D", 4: "KR", None: "KK"}
    assert {k: r.audit for k, r in got.items()} == audits
    assert {k: r.repaired_sha256 for k, r in got.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in repaired.items()}
    assert tuple(got[2])[1:7] == (1, 1, 1, 0, 3, 6) and tuple(got[3])[1:7] == (0, 1, 0, 0, 0, 2)
    assert turn_repair.repair_report(turns.limit(0)).count() == 0


def test_a_missing_answer_is_inserted():
    step = turn_repair.cheapest_edits("u")
    assert step.edits == "D" and turn_repair.edits_by_turn("u", "KI") == ["K", "A"]


def test_base_kinds_match_their_patterns():
    rng = random.Random(3)
    for _ in range(30_000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(18)))
        spans = [(personal_data.KINDS[s.kind], s.start, s.end) for s in personal_data.find_spans(text)]
        assert [s for s in spans if s[0] in personal_data.BASE_KINDS] == brute.personal_data(text), text


@pytest.mark.parametrize("text, redacted", [
    ("IBAN DE89 3704 0044 0532 0130 00, or IBAN DE88 3704 0044 0532 0130 00", "IBAN [account], or IBAN DE88 3704 0044 0532 0130 00"),
    ('token = "24be64439e3e49cf46b2", Passport No: X1234567', 'token = "[account]", Passport No: [account]'),
    ("ftp://bob:pw@host.example/x?y and https://example.com/a", "[url] and https://example.com/a"),
    ("The account was closed in 2024. Users: 1200000", "The account was closed in 2024. Users: 1200000"),
])
def test_accounts_and_logins(text, redacted):
    assert personal_data.redacted(text, personal_data.find_spans(text)) == redacted


def test_documents_with_personal_data(spark):
    texts = [None, "", "🙂 a@b.cc", "🙂 a@b.cc", "nothing " * 50_000 + "127.0.0.1"]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = sorted((r.doc_id, r.spans, r.n_email, r.n_ip) for r in personal_data.personal_data_report(docs).collect())
    assert got == [(0, "", 0, 0), (0, "", 0, 0), (1, "email:2:8", 1, 0), (1, "email:2:8", 1, 0), (2, "ip:400000:400009", 0, 1)]
    assert [r.text for r in personal_data.find_personal_data(docs.where("doc_id = 1"), redact=True).collect()] == ["🙂 [email]"] * 2
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0
