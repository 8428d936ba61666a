"""Text operators against brute-force versions on small invented texts."""

from __future__ import annotations

import datetime
import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterlab.llm import bpe, near_texts, privacy, quality, repeats
from rosterlab.llm.queries import VOCABULARY, vocabulary

DOCS = "doc_id long, text string"
WORDS = [f"w{n}" for n in range(400)]


def _words(rnd, count):
    return [rnd.choice(WORDS) for _ in range(count)]


def test_tokens_equal_the_library(spark):
    # Invented texts: control strings, odd white space, other scripts, random letters.
    rnd = random.Random(5)
    texts = [None, "", "  \n", "It's <|endoftext|> Ünïcode ΟΔΟΣ́ 123!?", "a\x1cb c ́d", "日本語🙂", "aaaaaaaaaaaaa"]
    texts += ["".join(rnd.choice("abdeinorst' .") for _ in range(200)) for _ in range(60)] + ["long words " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("token_ids", F.lit("clash"))
    coded = bpe.decode(bpe.encode(docs, vocabulary()), vocabulary())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for row in coded.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.text == texts[row.doc_id]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), vocabulary()).count() == 0


def test_repeated_windows_go_everywhere(spark):
    rnd = random.Random(1)
    passage, texts = _words(rnd, 60), [_words(rnd, rnd.randint(0, 120)) for _ in range(40)]
    texts[3][10:10] = passage
    texts[4] += passage[5:45]
    texts[5] += passage[:34]  # one word short of a window
    texts[6] = passage[:40] + passage[:40]
    texts[7] = ["again"] * 80
    texts[8] = texts[9] = _words(rnd, 50)
    rows = [(n, " ".join(t)) for n, t in enumerate(texts)] + [(98, None), (99, "")]
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    windows = Counter(tuple(t[i : i + 35]) for t in texts for i in range(len(t) - 34))
    for n, text in enumerate(texts):
        gone = {i + k for i in range(len(text) - 34) if windows[tuple(text[i : i + 35])] > 1 for k in range(35)}
        assert found[n].n_removed == len(gone)
        assert found[n].kept == " ".join(w for i, w in enumerate(text) if i not in gone)
    assert found[98].n_words == found[99].n_words == 0 and len(found) == len(rows)
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_texts_equal_brute_force(spark):
    rnd = random.Random(2)
    texts = [" ".join(_words(rnd, 150)) for _ in range(30)]
    for n in range(25):  # copies with one to five words changed
        words = texts[n % 6].split()
        for _ in range(1 + n % 5):
            words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[0], "two words", "two words", "", None, "", "one " * 5000]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, "no id")]
    found = {r.doc_id: r for r in near_texts.similar_texts(spark.createDataFrame(rows, DOCS)).collect()}
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for n, one in enumerate(sets):
        near = [m for m, two in enumerate(sets) if m != n and one and two and len(one & two) / len(one | two) >= 0.8]
        assert found[n].n_links == len(near)
        for m in near:
            group = [min(group[n], group[m]) if g in (group[n], group[m]) else g for g in group]
    assert [found[n].class_id for n in range(len(texts))] == group and len(found) == len(texts)
    assert near_texts.similar_texts(spark.createDataFrame([], DOCS)).count() == 0


def test_pseudonyms_keep_format_and_can_be_turned_back(spark):
    # All values are invented.
    texts = [
        "mail ann.42@mail.example.com, card 4041894974608795 and 4041894974608796.",
        "call +1 (988) 555-2485 from 10.20.30.40, born 1987-02-28, not on 2001-02-30",
        'token = "1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae" again ann.42@mail.example.com',
        "nothing private in 12 words",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("n_replaced", F.lit("clash"))
    hidden = privacy.replace_private(docs, b"key")
    rows = {r.doc_id: r for r in hidden.collect()}
    assert [rows[n].n_replaced for n in range(6)] == [2, 3, 2, 0, 0, 0]
    assert "4041894974608796" in rows[0].text and "2001-02-30" in rows[1].text and rows[3].text == texts[3]
    new = rows[0].text.split()[1].strip(",")
    assert new in rows[2].text and new != "ann.42@mail.example.com" and new.endswith("@mail.example.com")
    number = rows[0].text.split()[3]
    assert privacy.luhn_digit(number[:-1]) == number[-1]
    assert {r.doc_id: r.text for r in privacy.replace_private(hidden, b"key", back=True).collect()} == dict(enumerate(texts))


def test_values_beside_other_numbers_are_replaced():
    # All values are invented. Each line has its private values between angle brackets.
    lines = [
        "<4041894974608795> 12/27", "<4041894974608795> 123", "<4041894974608795>-123", "123 <4041894974608795>", "123-<4041894974608795>",
        "<4041 8949 7460 8795> 123", "2024 <4041 8949 7460 8795>", "<40 41 89 49 74 60 87 95> 123", "2001-02-30 <4041894974608795>",
        "<2024-01-15> <2024-01-16>", "<123-45-6789> <1987-02-28>", "<415-555-2671> 94105", "12345 <1987-02-28>",
    ]
    for line in lines:
        text = re.sub("[<>]", "", line)
        hidden, count = privacy.pseudonymise(text, b"key")
        assert count == line.count("<")
        assert re.fullmatch(re.sub("<.*?>", lambda m: re.sub(r"\d", r"\\d", m[0][1:-1]), line), hidden)
        assert not any(value in hidden for value in re.findall("<(.*?)>", line))
        assert privacy.pseudonymise(hidden, b"key", back=True) == (text, count)
    card = privacy.pseudonymise("4041894974608795", b"key")[0]
    assert all(card in privacy.pseudonymise(t, b"key")[0] for t in ("4041894974608795 123", "123 4041894974608795"))


def test_dates_and_phone_numbers_have_one_pseudonym_in_every_spelling():
    # All values are invented.
    hide = lambda text: privacy.pseudonymise(text, b"key")[0]
    for day in (datetime.date(1900, 1, 1) + datetime.timedelta(n) for n in range(0, 73000, 97)):
        year_first, stamp, month_first = f"{day}", f"{day}T10:00:00", f"{day:%m/%d/%Y}"
        new = datetime.date.fromisoformat(hide(year_first))
        assert hide(stamp) == f"{new}T10:00:00" and hide(f"{day:%d.%m.%Y}") == f"{new:%d.%m.%Y}"
        if day.day > 12:
            assert hide(month_first) == f"{new:%m/%d/%Y}"
        for text in (year_first, stamp, month_first):
            assert privacy.pseudonymise(hide(text), b"key", back=True) == (text, 1)
    assert hide("13/13/2001 2001-02-30T10:00") == "13/13/2001 2001-02-30T10:00"

    for spellings in (
        ("415-555-2671", "(415) 555-2671", "415.555.2671", "+1 415 555 2671", "+1-415-555-2671", "+14155552671"),
        ("+49 30 1234 5678", "+49 (30) 12345678", "+493012345678"),
        ("+420 601 234 567", "+420601234567"),
    ):
        hidden = [hide(s) for s in spellings]
        assert len({re.sub(r"\D", "", h)[-8:] for h in hidden}) == 1
        for text, new in zip(spellings, hidden):
            assert new != text and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", text)
            assert privacy.pseudonymise(new, b"key", back=True) == (text, 1)


def test_account_numbers_in_groups_are_replaced():
    # Published sample numbers, and one made invalid for the test.
    for number in ("DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947"):
        plain = privacy.pseudonymise(number.replace(" ", ""), b"key")[0]
        hidden, count = privacy.pseudonymise(f"to {number} 2024 BIC", b"key")
        new = hidden[3:-9]
        assert count == 1 and new != number and new.replace(" ", "") == plain
        assert [len(g) for g in new.split(" ")] == [len(g) for g in number.split(" ")]
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
        assert privacy.pseudonymise(hidden, b"key", back=True)[0] == f"to {number} 2024 BIC"
    assert privacy.pseudonymise("DE88 3704 0044 0532 0130 00", b"key") == ("DE88 3704 0044 0532 0130 00", 0)


def test_permutation_hits_every_value_once():
    assert sorted(privacy.permute(n, 1000, b"k", "n") for n in range(1000)) == list(range(1000))


def test_quality_on_texts_held_out(spark):
    # Invented texts: every third one shouts.
    rnd = random.Random(3)
    texts = [" ".join(w.upper() + "!!" if n % 3 == 0 else w for w in _words(rnd, 60)) for n in range(600)]
    docs = spark.createDataFrame([(n, t, None) for n, t in enumerate(texts)], DOCS + ", n_chars long")
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(600)] + [(None, 1), (7, None)], "doc_id long, quality int")
    machine = quality.fit(docs, labels.filter(~quality.held_out("doc_id")), "quality", metadata=["n_chars"])
    scored = quality.score(docs.union(spark.createDataFrame([(900, None, None), (901, "", 0)], docs.schema)), machine, metadata=["n_chars"])
    rows = {r.doc_id: r.score for r in scored.collect()}
    assert all((rows[n] >= 0.3) == (n % 3 > 0) for n in range(600))
    assert 0 <= rows[900] <= 1 and 0 <= rows[901] <= 1
    unfitted = quality.fit(docs, labels.limit(0), "quality", metadata=["n_chars"])
    assert {r.score for r in quality.score(docs, unfitted, metadata=["n_chars"]).collect()} == {0.5}


def test_pair_term_equals_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    x, v = rng.normal(size=6), rng.normal(size=(6, 3))
    machine = quality.FactorisationMachine(0.0, np.zeros(6), v, np.zeros(6), np.ones(6))
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert np.isclose(machine.scores(x[None])[0], 1 / (1 + np.exp(-pairs)))
