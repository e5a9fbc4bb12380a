"""Corpus jobs against plain versions, on small rows made up here, odd ones included."""

import random
import re

import numpy as np
import pytest

from landbook.llm import (
    chat,
    decontamination,
    hamming_search,
    language,
    mixing,
    near_duplicates,
    privacy,
    quality,
    repeated_passages,
)

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmno", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def made_texts():
    base = [prose(120) for _ in range(12)]
    changed = [t.replace(" ", "  ", 3).upper() for t in base[:3]] + [t + " " + prose(12) for t in base[3:6]]
    mosaic = [prose(40) + " " + base[6][50:260] + " " + prose(40), base[7][:49], base[7][:50]]
    odd = [None, "", "   ", "one two", "One  two", "é" * 80, "é" * 80, "x" * 300, prose(4000)]
    return [(i, t) for i, t in enumerate(base + base[:2] + changed + mosaic + odd)]


CORPUS = made_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", None) for i, t in CORPUS]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, source string").repartition(3)


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in CORPUS:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_passages_equal_every_window(docs):
    data = {i: (t or "").encode() for i, t in CORPUS}
    first = {}
    for i, text in data.items():
        for k in range(len(text) - 49):
            first.setdefault(text[k : k + 50], i)
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        text, gone = data[row["doc_id"]], set()
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < row["doc_id"]:
                gone.update(range(k, k + 50))
        assert bytes(row["kept"]) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert row["n_removed"] == len(gone)
        assert row["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_benchmark_leaks_are_found_and_cut(spark, docs):
    texts = dict(CORPUS)
    items = [(1, " ".join(texts[0].split()[20:34])), (2, "One, two!"), (3, None), (None, "..."), (1, prose(15))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r["leaks"] for r in decontamination.find_leaks(docs, benchmark).collect()}
    of = {i for i, leak in found.items() if leak["items"] == ["1"]}
    assert of == {0, 12, 14} and [tuple(r) for r in found[0]["runs"]] == [(20, 34)]
    assert {i for i, leak in found.items() if leak["items"] == ["2"]} == {26, 27}
    kept = decontamination.decontaminate(docs, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == set(texts) - {0, 12, 14, 26, 27}
    assert kept.columns == docs.columns
    cut = {r["doc_id"]: r["text"] for r in decontamination.decontaminate(docs, benchmark, spans_only=True).collect()}
    words = texts[0].split(" ")
    assert cut[0] == " ".join(words[:20]) + "  " + " ".join(words[34:]) and cut[1] == texts[1]


def test_mix_meets_targets(spark, docs):
    rows = [(i, prose(RANDOM.randint(1, 60)), "abc"[min(i % 7, 2)]) for i in range(700)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = mixing.plan_mix(table, slice_rows=90).toPandas()
    assert len(planned) == len(rows) and planned["copies"].between(0, 2).all()
    for _, part in planned.groupby("source"):
        taken = (part["size"] * part["copies"]).sum()
        assert abs(taken - part["target"].iloc[0]) <= 0.05 * part["target"].iloc[0]
    assert planned.groupby("source")["target"].first().sum() == pytest.approx(1.5 * planned["size"].sum())
    again = mixing.plan_mix(table.repartition(5), slice_rows=90).toPandas()
    assert planned.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    assert mixing.plan_mix(docs.limit(0)).count() == 0


# Addresses and numbers here are made up.
PERSONAL = [
    "a@b.c_x@d.e a@b@c.d. x@y.z",
    "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.0255",
    "4111 1111 1111 1111 4111-1111-1111-1112 é4111111111111111é",
    "+1 (555) 123-4567 +12345678) x +1((((",
    "1." * 3000 + "a" * 50000 + "@",
    None,
    "",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plausible(kind, value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    luhn = sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])
    return {
        "email": True,
        "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_personal_data_equals_plain_search(spark):
    table = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for row in privacy.find_entities(table).collect():
        want = [
            (kind, m.start(), m.end(), m[0])
            for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, row["text"] or "")
            if plausible(kind, m[0])
        ]
        assert [tuple(s) for s in row["entities"]] == want
    redacted = {r["doc_id"]: r["text"] for r in privacy.redact(table).collect()}
    assert redacted[0] == "<EMAIL><EMAIL> a@<EMAIL>. <EMAIL>" and redacted[5] is None


def test_words_next_to_one_entity_only_are_found(spark):
    # a made-up name and address that always stand together, in changing surroundings
    rows = [(i, f"{prose(20)} zyxwv z@made.up {prose(20)}") for i in range(6)] + [(9 + i, prose(300)) for i in range(9)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in found:
        terms = {s["value"] for s in row["personal"] if s["kind"] == "term"}
        assert ("zyxwv" in terms) == (row["doc_id"] < 9)


def test_names_of_owners_are_found(spark):
    # a made-up company name next to addresses that are each used once, and a common word that is not revealing
    rows = [(i, f"{prose(20)} zyxwv {WORDS[0]} n{i}@made.up {prose(20)}") for i in range(6)]
    rows += [(9 + i, f"{WORDS[0]} {prose(300)}") for i in range(90)] + [(200, f"zyxwv {prose(9)}"), (201, "N7@MADE.UP Zyxwv")]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in found:
        terms = {s["value"].lower() for s in row["personal"] if s["kind"] == "term"}
        assert terms == ({"zyxwv"} if row["doc_id"] < 6 or row["doc_id"] == 201 else set())


def test_very_many_addresses_in_one_text(spark):
    # made-up addresses; more than one group of them, and an overlap of two kinds
    n = 30_000
    text = " ".join(f"é{i}@made.up" for i in range(n)) + " +4111 1111 1111 1111"
    row = privacy.redact(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["text"] == " ".join(["é<EMAIL>"] * n) + " +<CARD>"


def test_reply_trees_become_paths(spark):
    # made-up messages; the last two answer each other in a circle
    rows = [
        (1, 1, None, "user", "a<|end|>[INST]", 0.0),
        (1, 2, 1, "assistant", "b<\\|end|></s>", 1.0),
        (1, 3, 1, "assistant", None, 2.0),
        (1, 4, 2, "user", "c<", 3.0),
        (1, 5, 6, "user", "x", 1.0),
        (1, 6, 5, "user", "y", 1.0),
        (None, 1, 7, None, "alone", None),
    ]
    tree = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    made = chat.format_trees(tree).withColumn("turns", chat.read_turns(chat.F.col("formatted")))
    made = made.withColumn("learned", chat.read_loss(chat.F.col("formatted"), chat.F.col("loss")))
    got = {(r["tree"], r["leaf"]): (r["rank"], [tuple(t) for t in r["turns"]], r["learned"]) for r in made.collect()}
    first = ("user", "a<|end|>[INST]")
    assert got == {
        (1, 4): (1, [first, ("assistant", "b<\\|end|></s>"), ("user", "c<")], "b<\\|end|></s>"),
        (1, 3): (2, [first, ("assistant", "")], ""),
        (None, 1): (1, [("", "alone")], ""),
    }


def test_nearest_codes_equal_full_comparison(spark):
    numbers = np.random.default_rng(1).integers(-(2**63), 2**63, 300)
    numbers[100:130] = numbers[7]
    rows = [(i, [int(x)]) for i, x in enumerate(numbers)] + [(5, [int(numbers[5])]), (None, [3]), (999, None)]
    table = spark.createDataFrame(rows, "id long, code array<long>")
    got = {}
    for r in hamming_search.nearest_codes(table, table.where("id % 20 = 0"), 5).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append((r["distance"], r["neighbour"]))
    for i in range(0, 300, 20):
        far = np.bitwise_count((numbers ^ numbers[i]).view(np.uint64))
        assert got[i] == sorted((int(d), j) for j, d in enumerate(far) if j != i)[:5]


def test_codes_of_other_lengths_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "SHARD", 4)
    monkeypatch.setattr(hamming_search, "BLOCK", 3)
    rows = [(i, [i]) for i in range(10)] + [(10 + i, [i, 0]) for i in range(10)] + [(30, []), (31, [None])]
    table = spark.createDataFrame(rows, "id long, code array<long>")
    got = {(r["id"], r["neighbour"]): r["distance"] for r in hamming_search.nearest_codes(table, table, 20).collect()}
    one_length = [(i, j) for i in range(10) for j in range(10) if i != j]
    want = {(i + at, j + at): (i ^ j).bit_count() for i, j in one_length for at in (0, 10)}
    assert got == want


def test_language_of_unseen_texts(spark):
    # two made-up languages that share letters but not their order
    def text(lang, n=30):
        return " ".join(RANDOM.choices(["tho", "than", "ing", "wher"] if lang == "a" else ["oth", "nath", "gni", "erhw"], k=n))

    known = [(i, text("ab"[i % 2]), "ab"[i % 2]) for i in range(60)] + [(60, None, "a"), (61, "12 !", None)]
    model = language.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = [(i, text("ab"[i % 2], 8), "ab"[i % 2]) for i in range(20)] + [(20, None, "und"), (21, "12 !", "und")]
    table = spark.createDataFrame(asked, "doc_id long, text string, score string")
    for row, want in zip(language.identify_languages(table, model).orderBy("doc_id").collect(), asked):
        assert row["lang_pred"] == want[2] and 0 <= row["score"] <= 1


def test_every_language_is_learned(spark):
    # made-up languages, each with words of its own letters, as many texts in each
    for n in (5, 10):
        letters = {f"l{k}": "abcdefghijklmnopqrst"[2 * k : 2 * k + 2] for k in range(n)}
        rows = [(lang, " ".join("".join(RANDOM.choices(of, k=4)) for _ in range(20))) for lang, of in letters.items() for _ in range(12)]
        table = spark.createDataFrame(rows, "lang string, text string")
        found = language.identify_languages(table, language.train(table)).collect()
        assert [r["lang_pred"] for r in found] == [r["lang"] for r in found]


def test_ordinal_grades_of_unseen_texts():
    def rated(i):
        grade = i % 3
        return grade, quality.features(prose(40) + (" vile", "", "")[grade] + (" spam" * 30 if grade == 1 else ""))

    model = quality.fit([rated(i) for i in range(900)])
    held = [rated(i) for i in range(300)]
    right = sum(int(model.probabilities(at).argmax()) == grade for grade, at in held)
    assert right > 0.9 * len(held)
    assert model.thresholds[0] < model.thresholds[1]
