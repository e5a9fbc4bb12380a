"""Near duplicates where many similar documents meet: one hot bucket, and long texts just below the limit."""

import random

import pyarrow as pa

from landbook.llm import near_duplicates


def shingle_set(text):
    words = text.lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def groups_by_all_pairs(texts):
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_hot_bucket_with_strangers(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(5000)}"
    base = [word() for _ in range(150)]

    def changed(words, most):
        words = list(words)
        for _ in range(rng.randint(0, most)):
            words[rng.randrange(len(words))] = word()
        return " ".join(words)

    far = changed(base, 40).split()
    texts = [changed(base, 3) for _ in range(150)] + [changed(far, 4) for _ in range(12)] + [changed(base, 12) for _ in range(60)]
    rng.shuffle(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_near_duplicates(table).collect()}
    assert [found[i] for i in range(len(texts))] == groups_by_all_pairs(texts)


def test_long_texts_just_below_the_limit_are_ruled_out_by_bitmaps():
    rng = random.Random(9)
    shared = [f"w{rng.randrange(9000)}" for _ in range(4000)]
    own = lambda n: " ".join([*shared[: 4000 - n], *(f"x{rng.random()}" for _ in range(n))])
    bitmap = lambda texts: near_duplicates.wide_bitmap.func(pa.array(texts))
    below, above = [own(760) for _ in range(12)], [own(500) for _ in range(12)]
    for texts, linked in ((below, False), (above, True)):
        a, b = (shingle_set(t) for t in texts[:2])
        assert (100 * len(a & b) >= 75 * len(a | b)) == linked
        assert set(near_duplicates.may_be_linked.func(bitmap(texts[:-1]), bitmap(texts[1:])).to_pylist()) == {linked}
    short, long = " ".join(shared[:3000]), " ".join(shared[:3900])  # bitmaps of different lengths
    assert near_duplicates.may_be_linked.func(bitmap([short, short]), bitmap([long, below[0]])).to_pylist() == [True, True]
