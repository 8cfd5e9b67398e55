"""Pseudonyms: formats, links between equal values, and texts that must stay. All values are made up."""

import datetime
import re

from revertex.llm.pseudonyms import pseudonymise


def luhn(digits):
    twice = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in twice) % 10 == 0


def run(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "found long, text string")
    return [r.text for r in sorted(pseudonymise(docs, key).collect())]


def card_numbers(n):
    return [next(f"{4000 + k:04d}{k * 77777:011d}{c}" for c in range(10) if luhn(f"{4000 + k:04d}{k * 77777:011d}{c}")) for k in range(n)]


def test_formats(spark):
    cards = card_numbers(200)
    made = run(spark, cards)
    assert all(len(c) == 16 and luhn(c) for c in made) and len(set(made)) == 200 and not set(made) & set(cards)
    spaced = run(spark, [re.sub(r"(\d{4})(?=\d)", r"\1-", c) for c in cards[:5]])
    assert [s.replace("-", "") for s in spaced] == made[:5]
    phones = run(spark, [f"+1 (269) 555-{k:04d}" for k in range(300)])
    assert len(set(phones)) == 300 and all(re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", p) for p in phones)
    ips = run(spark, [f"10.0.{k}.7" for k in range(256)])
    assert len(set(ips)) == 256 and all(max(map(int, p.split("."))) < 256 and p.count(".") == 3 for p in ips)
    days = run(spark, [str(datetime.date(2024, 1, 1) + datetime.timedelta(k)) for k in range(366)])
    assert len({datetime.date.fromisoformat(d) for d in days}) == 366


def test_links_and_surroundings(spark):
    card = card_numbers(1)[0]
    a, b = run(spark, [f"pay {card}, then {card}!", f"x\n{card}\tann.lee@example.com and Ann.Lee@example.com."])
    new = re.search(r"\d{16}", a)[0]
    assert a == f"pay {new}, then {new}!" and b.startswith(f"x\n{new}\t")
    mails = re.findall(r"\S+@example\.com", b)
    assert len(mails) == 2 and mails[0] == mails[1] and "ann" not in b.lower()
    assert run(spark, [card], "other") != [new]


def test_other_texts_stay(spark):
    wrong = card_numbers(1)[0][:-1]
    texts = [None, "", "no numbers", f"{wrong}{(int(card_numbers(1)[0][-1]) + 1) % 10}", "2024-02-31", "999.1.1.1", "1.2.3.4.5", "a" * 300_000, "v1234567890123456x", "12 34"]
    assert run(spark, texts) == texts


def test_cards_beside_other_numbers(spark):
    cards = card_numbers(40)
    new = dict(zip(cards, run(spark, cards)))
    spaced = lambda c: re.sub(r"(\d{4})(?=\d)", r"\1 ", c)
    forms = ["{} 123", "2 {}", "{} 12/27", "12345 {} 123", "1234-{}", "123 456 {}"]
    made = run(spark, [form.format(c) for c in cards for form in forms])
    assert made == [form.format(new[c]) for c in cards for form in forms]
    forms = ["{} 123", "2 {}", "{} 12/27", "123 456 {}", "{} 3rd"]
    made = run(spark, [form.format(spaced(c)) for c in cards for form in forms])
    assert made == [form.format(spaced(new[c])) for c in cards for form in forms]
    halves = [f"{c[:8]} {c[8:]}" for c in cards]
    assert not any(h in m for h, m in zip(halves, run(spark, [f"{h} 123" for h in halves])))


def test_values_after_other_numbers(spark):
    values = ["269-555-0123", "269.555.0123", "2024-01-15", "10.0.3.7", "77@example.com"]
    new = run(spark, values)
    for before in ("12345678", "4000000000000000"):  # no valid card, alone or with what follows
        assert run(spark, [f"{before} {v}" for v in values]) == [f"{before} {v}" for v in new]


def test_very_long_addresses_and_lists(spark):
    dotted = "ann@" + "a." * 200_000 + "com"
    made = run(spark, [dotted, "ann@" + "ab." * 200_000 + "com"])
    assert made[0] == dotted and "ann" not in made[1]  # no part of the first could end a domain
    cards = card_numbers(2000)
    assert run(spark, ["\n".join(cards)]) == ["\n".join(run(spark, cards))]


def test_empty_table(spark):
    assert pseudonymise(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0
