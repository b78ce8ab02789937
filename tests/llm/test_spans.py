"""Personal data and secrets, against the plain patterns. All addresses, numbers and keys are made up for the tests."""

from __future__ import annotations

import functools
import math
import random
import re
import time

import pytest

from shopstar.llm import credentials, personal_data
from texts import ODD, documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if good[kind]:
                found.append((m.start(), m.end(), kind))
    return found


def test_checked_spans_match_the_plain_patterns(spark):
    pick = random.Random(4)
    signs = ["1", "2", "55", "255", "256", ".", ".", "-", " ", "+1", "@", "a.b", "x", "é", "😀", "(", ")", "_", "%",
             "4111 1111 1111 1111", "4000-0000-0000-0002", "me@site.org", "10.0.0.1", "+1 (212) 555-0100", "\n"]
    texts = ODD + ["".join(pick.choices(signs, k=pick.randrange(25))) for _ in range(1500)]
    texts += ["9" * 50_000, "a" * 50_000 + "@b", "a@b" + ".c" * 20_000, "1.2.3." * 3000, "+1" + " " * 9000]
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.start, s.end, s.kind) for s in row.checked] == expected(texts[row.doc_id])
        assert not any(a.start < c.end and c.start < a.end for a in row.added for c in row.checked)


def test_time_stays_in_proportion_to_the_matches(spark):
    texts = ["a1 " * 350_000, "(" * 1_000_000, "me@site.org " * 40_000, "1.2.3.4 " * 60_000]
    started = time.monotonic()
    rows = personal_data.find_personal_data(documents(spark, texts)).collect()
    assert time.monotonic() - started < 90
    assert {r.doc_id: len(r.checked) for r in rows} == {0: 0, 1: 0, 2: 40_000, 3: 60_000}


def test_added_spans_do_not_overlap(spark):
    rows = [(1, 0, 5, 0.9, "phone"), (1, 3, 9, 0.95, "email"), (1, 9, 12, 0.9, "ip"), (1, 20, 30, 0.9, "card"),
            (1, 22, 24, 0.8, "phone"), (1, 26, 28, 0.8, "phone"), (2, 4, 8, 0.9, "ip")]
    merged = personal_data._merge(spark.createDataFrame(rows, "row bigint, start int, end int, sure double, kind string"))
    assert sorted((r.row, r.start, r.end, r.kind) for r in merged.collect()) == [
        (1, 0, 9, "email"), (1, 9, 12, "ip"), (1, 20, 30, "card"), (2, 4, 8, "ip")]


def test_plain_texts_have_no_personal_data(spark):
    rows = personal_data.find_personal_data(documents(spark, ["no numbers", None])).collect()
    assert [(r.checked, r.added) for r in rows] == [([], []), ([], [])]
    assert personal_data.find_personal_data(documents(spark, ["x"]).limit(0)).count() == 0


def test_rare_personal_data_still_teaches_the_model(spark):
    pick = random.Random(5)
    texts = [" ".join(f"part{pick.randrange(10**pick.randint(1, 9))}.{pick.choice(['a', 'bcd', 'efghij'])}" for _ in range(300))
             for _ in range(400)]
    texts += [f"write to {pick.choice(['ann', 'bob', 'carla'])}{i}@site{i % 7}.org" for i in range(400)]
    texts.append("write to ann5@site1org")
    rows = personal_data.find_personal_data(documents(spark, texts), most=100).filter("size(added) > 0").collect()
    assert [(r.doc_id, [(s.start, s.end, s.kind) for s in r.added]) for r in rows] == [(800, [(9, 22, "email")])]


def test_secrets_of_known_formats_and_hard_values(spark):
    key, run = "AKIA" + "Q7" * 8, "0a1b2c3d" * 4
    texts = {f"é PassWord = '{run}'": ["assign", "hex"], f"x{key} AKIASHORT": ["access"], "token=abc12": [],
             "password: secret: changed!": ["assign"], "my password is f7Kq-x02zP.": ["guess"],
             "the password is required": [], "pwd: qwertyuiop": [], "passcode: 20240131": [], "deadbeef": []}
    found = credentials.find_secrets(documents(spark, [*texts, *ODD])).collect()
    for row in found:
        assert [s.kind for s in row.secrets] == [*texts.values(), *([] for _ in ODD)][row.doc_id], row.text
    hard = next(r for r in found if "f7Kq" in (r.text or ""))
    assert hard.text[hard.secrets[0].start : hard.secrets[0].end] == "f7Kq-x02zP"


@pytest.mark.parametrize("before,value,after", [
    ("the token is ", "eyJhbGciOi.J9_x-Kq7" * 8, ", keep it"), ("DB_PASSWORD=", "p@ssW0rd!x9", "\n"),
    ("dbPassword: ", "p@ssW0rd!x9", ""), ('{"password":"', "p@ssW0rd!x9!", '","name":"somebody"}'),
    ("secret='", 'p@"ssW0rd!x9', "' "), ('pwd="', "p@ssW0rd!x9", " unclosed")])
def test_hard_values_are_marked_up_to_their_end(before, value, after):
    spans = credentials.find_spans(before + value + after, 8.0)
    assert (len(before), len(before + value), "guess") in spans


def test_a_value_that_a_known_format_covers_in_part_is_marked_whole():
    assert credentials.find_spans("password=Tr0ub4dor!&3xyz", 8.0) == [(0, 18, "assign"), (9, 24, "guess")]
    assert credentials.find_spans("password=Tr0ub4dor3xyz", 8.0) == [(0, 22, "assign")]


def test_long_runs_are_scored_in_linear_time():
    started = time.process_time()
    assert credentials.guess_cost("a" * 100_000) < 8
    assert credentials.guess_cost("qw" * 50_000) < 8
    assert len(credentials.find_spans("password=" * 20_000 + "'" * 100_000, 8.0)) > 0
    assert time.process_time() - started < 20


def cheapest(value, ranks):
    """The same cost by trying every segment at every place."""
    @functools.cache
    def rest(i):
        if i == len(value):
            return 0.0
        costs = [math.log10(10 if value[i].isdigit() else 26 if value[i].isalpha() else 33) + rest(i + 1)]
        for end in range(i + 3, len(value) + 1):
            part = value[i:end]
            if part.lower() in ranks:
                costs.append(math.log10(ranks[part.lower()] + 1) + math.log10(2) * (part != part.lower()) + rest(end))
            if len(set(part)) == 1:
                costs.append(math.log10(95 * len(part)) + rest(end))
            if all(a + b in credentials.NEXT_KEYS for a, b in zip(part.lower(), part.lower()[1:])):
                costs.append(math.log10(188 * len(part)) + rest(end))
            for form, dates in ((r"(19|20)\d\d", 150), (r"(19|20)\d\d[-/.]?(0[1-9]|1[0-2])", 150 * 12),
                                (r"(19|20)\d\d[-/.]?(0[1-9]|1[0-2])[-/.]?(0[1-9]|[12]\d|3[01])", 150 * 12 * 31)):
                if re.fullmatch(form, part):
                    costs.append(math.log10(dates) + rest(end))
        return min(costs)
    return rest(0)


def test_the_cost_is_the_least_over_all_cuts():
    pick, ranks = random.Random(6), {"xylophone": 900, "the": 1, "yes": 20, "reward": 300}
    parts = ["x", "xx", "xxxx", "Xylophone", "ylophone", "the", "es", "qwerty", "yyy", "rewq", "ward", "2012", "-01", "01",
             "1999", "3", "999", "!", "K", "7"]
    values = ["".join(pick.choices(parts, k=pick.randrange(1, 7))) for _ in range(2000)] + ["xxxxylophone", "qwertyyy"]
    for value in values:
        assert credentials.guess_cost(value, ranks) == pytest.approx(cheapest(value, ranks)), value


def test_words_of_the_corpus_are_cheap_to_guess(spark):
    # made-up pass phrases: one of words that the texts use, one of words that they don't
    texts = ["Harbour lantern; velvet. Orchard"] * 12 + ["passphrase: harbour-lantern", "passphrase: hqrbvur-lxntzrn"]
    assert credentials.common_words(documents(spark, texts))[:4] == ["harbour", "lantern", "orchard", "velvet"]
    found = credentials.find_secrets(documents(spark, texts)).filter("size(secrets) > 0").collect()
    assert [r.doc_id for r in found] == [13]
    assert credentials.find_secrets(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("easy,hard", [("password", "pzsswqrx"), ("aaaaaaaa", "aqzmtkvb"), ("19991231", "57391842"),
                                       ("asdfghjk", "adhksgfj"), ("Welcome2020", "Wolcqme7391")])
def test_patterns_make_a_value_cheaper_to_guess(easy, hard):
    assert credentials.guess_cost(easy) < credentials.guess_cost(hard) - 1
