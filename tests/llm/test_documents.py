"""Operators on documents against plain Python versions, on small made-up rows with odd ones among them."""

import itertools
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import pytest

from larder.llm import byte_bpe, context_mixing, decontamination, languages, near_duplicates, quality_rules, secrets

WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS * 40)
TEXTS = {
    1: " ".join(WORDS),
    2: " ".join(WORDS).upper(),
    3: " ".join(WORDS[:-1] + ["other"]),
    4: " ".join(["x", *WORDS[20:50], "y", "z"]),
    5: "",
    6: None,
    7: "short text",
    8: "Short  TEXT",
    9: " \t\n ",
    10: LONG,
    11: LONG + " end",
    12: "é ü  'tis #1 | it's\n\nit's\n",
}


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, i, "a", None) for i, t in TEXTS.items()],
                                 "doc_id long, text string, id long, kind string, row string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("node_size", "size", "percent"), [(1000, 3, 85), (2, 3, 85), (1000, 5, 80)])
def test_near_duplicates_equal_brute_force(docs, node_size, size, percent):
    sets = {i: shingles(t, size) for i, t in TEXTS.items()}
    group = {i: i for i in TEXTS}
    for a, b in itertools.combinations(TEXTS, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = by_id(near_duplicates.near_duplicates(docs, shingle=size, percent=percent, node_size=node_size))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in TEXTS}


def test_near_duplicates_of_repeated_and_no_rows(docs, none):
    twice = near_duplicates.near_duplicates(docs.unionByName(docs))
    assert twice.count() == 2 * len(TEXTS)
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicates_of_one_original_are_one_group(spark):
    """Each variant is near the original (0.9) but hardly any other variant (0.82)."""
    words = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(3000):
        changed = {(i * k + i // 100 + k) % 100 for k in (1, 7, 13, 29, 41)} if i != 1500 else ()
        texts.append((i, " ".join(f"v{i}x{j}" if j in changed else w for j, w in enumerate(words))))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, shingle=1, percent=85, node_size=300)
    assert {r.component_id for r in found.collect()} == {0}


def test_near_duplicates_at_the_limit_meet_in_large_nodes(spark):
    """With nodes of one member, every pair takes the way of large nodes."""
    texts = [(2 * i + k, " ".join(f"p{i}w{j + 4 * k}" for j in range(36))) for i in range(5000) for k in (0, 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, shingle=1, node_size=1)
    assert found.where("kept").count() == 5000


def test_contamination_equals_brute_force(spark, docs, none):
    items = {1: " ".join(WORDS[5:25]), 2: "SHORT text", 3: None, 4: "", 5: " ".join(WORDS[30:41]), 6: "nowhere to be found"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for item, text in items.items():
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    found = by_id(decontamination.contamination(docs, benchmark))
    for i, text in TEXTS.items():
        words, hit, owners = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    owners |= own
        assert (found[i].n_words, found[i].n_hit, found[i]["items"], found[i].contaminated) == (
            len(words), len(hit), sorted(owners), bool(hit)), i
    assert decontamination.contamination(none, benchmark).count() == 0
    assert not decontamination.contamination(docs, benchmark.where("false")).where("contaminated").count()


def test_byte_bpe_equals_tiktoken_and_comes_back(docs, tokenizer_dir):
    import base64
    import os

    import tiktoken

    path = os.path.join(tokenizer_dir, byte_bpe.RANK_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, path, offsets=True)
    for i, row in by_id(encoded).items():
        assert row.ids == library.encode_ordinary(TEXTS[i] or "")
        assert not row.ids or (row.starts[0], row.ends[-1]) == (0, len(TEXTS[i]))
    assert {i: r.text for i, r in by_id(byte_bpe.decode(encoded, path)).items()} == {i: t or "" for i, t in TEXTS.items()}


def test_secrets_link_weak_parts_only_beside_each_other(spark):
    # Made-up credentials for the test.
    random = "aB3dE5gH7jK9mN1pQ3sT5v"
    texts = {
        1: 'token = "abcdefghijkl" and AKIA' + "Z" * 14,
        2: f"see https://db.example.com/x with {random} for it",
        3: f"only {random} here",
        4: f"https://db.example.com/x {'far away ' * 60} {random}",
        5: None,
        6: "password: short, deadbeefdeadbeef",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kinds = {i: [s.kind for s in r.spans] for i, r in by_id(secrets.find_secrets(docs)).items()}
    assert kinds == {1: ["assign", "access"], 2: ["endpoint", "random"], 3: [], 4: [], 5: [], 6: ["hex"]}
    clean = {i: r.text for i, r in by_id(secrets.redact(docs)).items()}
    assert clean[2] == "see [endpoint] with [random] for it" and clean[5] is None and clean[3] == texts[3]


def test_secrets_link_parts_at_every_distance_in_scope(spark):
    # Made-up credentials for the test.
    key, long_key, account, address = "aB3dE" * 8, "aB3dE" * 130, "login=someone", "https://db.example.com/" + "x" * 500
    texts = [" " * shift + a + " " * gap + b for a, b in ((key, account), (account, key), (long_key, account), (address, key), (key, address))
             for shift in range(0, 50, 7) for gap in (1, 19, 20, 21, 45, 181, 200, 201)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for scope in (20, 200):
        found = by_id(secrets.find_secrets(docs, scope=scope))
        for i, text in enumerate(texts):
            weak = [p for p in secrets.parts(text) if p[0] in secrets.WEAK]
            near = {p for a, b in itertools.permutations(weak, 2) if (a[0] == "random") != (b[0] == "random")
                    and max(a[1], b[1]) - min(a[2], b[2]) in range(scope + 1) for p in (a, b)}
            assert {(s.kind, s.start, s.end) for s in found[i].spans if s.kind in secrets.WEAK} == near, (scope, text)


def test_quality_measures_equal_brute_force(docs):
    for i, row in by_id(quality_rules.measure(docs)).items():
        text = TEXTS[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), i


def test_quality_rules_reject_what_labels_call_bad(spark):
    good, bad = " ".join(WORDS[:30]), " ".join(w + "###" for w in WORDS[:30])
    docs = spark.createDataFrame([(i, f"{good if i % 3 else bad} t{i}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0) if i % 50 else None) for i in range(200)], "doc_id long, quality int")
    judged = by_id(quality_rules.judge(docs, labels))
    assert all(r.kept == (i % 3 > 0) for i, r in judged.items())
    assert all(r.kept for r in quality_rules.judge(docs, labels.where("false")).collect())


def test_languages_of_new_texts(spark, docs, none):
    rows = [(f"the {a} and the {b} of this", "en") for a, b in itertools.permutations(["house", "thing", "water", "other"], 2)]
    rows += [(f"der {a} und die {b} von nicht", "de") for a, b in itertools.permutations(["haus", "ding", "wasser", "andere"], 2)]
    model = languages.train(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    texts = spark.createDataFrame([(1, "the weather of the north"), (2, "der wind und die sonne"), (3, "123 ² ½ ① --"), (4, None)],
                                  "doc_id long, text string")
    found = by_id(languages.identify(texts, model))
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    unlearned = languages.identify(docs, languages.train(none.selectExpr("text", "kind as lang")))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_text_scores_prefer_familiar_texts(spark):
    familiar = [(i, " ".join(WORDS[i % 7:i % 7 + 40]), i % 10 == 0) for i in range(200)]
    odd = [(900, "qzx jjv " * 20, True), (901, None, True), (902, "", True)]
    docs = spark.createDataFrame(familiar + odd, "doc_id long, text string, apart boolean")
    found = by_id(context_mixing.score(docs, "apart"))
    assert found[10].bits_per_byte < found[900].bits_per_byte / 2
    assert found[901].score == found[902].score < 0
    assert (found[901].n_tokens, found[901].n_known, found[900].n_known) == (1, 1, 1)
    assert context_mixing.score(docs.where("apart"), "apart").count() == 23


def test_text_scores_take_recurring_sequences_apart_once(monkeypatch):
    """Bytes that follow the same bytes are counted and scored together, with the results of one by one."""
    import numpy as np
    import pyarrow as pa

    texts = ["the house and the thing " * 40, "\0" * 9, "", "größe " * 30, "the house"]
    size = sum(len(t.encode()) + 1 for t in texts)
    random = np.random.default_rng(1)
    code = context_mixing.prefix_code(np.bincount(np.frombuffer("".join(texts).encode(), np.uint8), minlength=256))
    tables = [random.integers(-127, 128, 2**bits, np.int8) for bits in context_mixing.ORDERS.values()]
    weights = np.full((context_mixing.GATES, len(tables) + 1), 0.2)
    costs = -random.random((context_mixing.GATES, 2 * context_mixing.LIMIT * context_mixing.STEPS + 1, 2)).astype(np.float32)
    taken, decisions = [], context_mixing._decisions

    def watched(*args):
        for step in decisions(*args):
            taken.append(len(step[1]) if step[0] == 0 else 0)
            yield step

    def run(step, *value, batches):
        taken.clear()
        rows = [pa.RecordBatch.from_pydict({"id": range(len(b)), "held_out": [False] * len(b), "text": b}) for b in batches]
        return list(step(SimpleNamespace(value=value[0] if len(value) == 1 else value))(iter(rows)))

    def counts(batches):
        blocks = run(context_mixing._count_bits, code, batches=batches)
        return {b["block"][0].as_py(): np.frombuffer(zlib.decompress(b["data"][0].as_py()), np.int32) for b in blocks}

    def scores(batches):
        found = run(context_mixing._score, code, tables, weights, costs, np.zeros(0, np.uint64), np.zeros(0), batches=batches)
        return [score for b in found for score in b["score"].to_pylist()]

    monkeypatch.setattr(context_mixing, "_decisions", watched)
    together = counts([texts])
    assert sum(taken) < size / 5
    singly = [counts([[t]]) for t in texts]
    assert together.keys() == {block for one in singly for block in one}
    assert all((values == sum(one.get(block, 0) for one in singly)).all() for block, values in together.items())
    length = code[0][np.frombuffer(b"\xff".join([*(t.encode() for t in texts), b""]), np.uint8)].sum()
    assert sum(int(values.sum()) for values in together.values()) == length * len(tables)

    again = scores([texts] * 3)
    assert sum(taken) == size  # the first batch only
    assert again == pytest.approx([scores([[t]])[0] for t in texts] * 3, rel=1e-12)


def test_text_scores_are_probabilities():
    """The decisions of a prefix code spell every byte in one way only."""
    import numpy as np

    length, _, _ = context_mixing.prefix_code(np.array([1000, 1, 0, 50] + [0] * 252))
    assert sum(2.0 ** -int(n) for n in length) == 1
