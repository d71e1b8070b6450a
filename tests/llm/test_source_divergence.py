"""Source divergence against a direct computation with plain integers, on small made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.llm.source_divergence import shares, source_divergence


def expected(rows, least, top):
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in texts[lang].items() if n >= least]
        groups = {s: n for (other, s), n in counts.items() if other == lang}

        def parts(n, kept=kept):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = parts(sum(groups.values(), Counter()))
        own = {s: parts(n) for s, n in groups.items()}
        for s, n in groups.items():
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(whole[t] - own[s][t], t.encode()) for t in kept if n[t] and own[s][t] > whole[t]]
            out |= {(lang, s, "pair", i.decode(), -v, k) for k, (v, i) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", i.decode(), -v, k) for k, (v, i) in enumerate(sorted(terms)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    words = [*"abcdefghijklmnop", "É", "été", "日本", "Zoë's", "x1y", "42", "--", "q_r"]
    texts = [(["en", "fr", None][rng.integers(3)], f"s{rng.integers(5)}", " ".join(rng.choice(words, rng.integers(30)))) for _ in range(300)]
    return [*texts, ("en", None, "a A a"), ("en", "wordless", None), ("en", "wordless", ""), ("xx", "rare", "once"), ("xx", "none", "7"),
            ("en", "long", "a b É " * 20_000), *[texts[0]] * 5]


@pytest.mark.parametrize(("memory", "page"), [(500_000, 20_000), (20, 3)])
def test_equals_direct_computation(spark, rows, memory, page):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, value long, part string").repartition(7)
    found = [tuple(r) for r in source_divergence(docs, least_texts=12, top=4, memory=memory, page=page).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, 12, 4)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_are_exact_for_large_counts():
    n, total = 123_456_789_012_345, 987_654_321_098_765
    assert shares(np.array([n]), np.array([total]))[0] == 1 + 10**9 * (n + 5) // total
