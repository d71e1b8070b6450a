"""Quality rules as a learned decision list, with DataFrame functions only.

Every text is measured once.  From labelled texts, sequential covering learns an ordered list of
rules that reject documents: a rule grows condition by condition (a measure above or below a
threshold), choosing by the gain in low-quality texts covered; it is pruned on labelled texts set
aside, and kept only if it is precise there; then the texts it covers are taken out and the next
rule is grown (after Fürnkranz and Widmer's IREP, ICML 1994).  Each step reads counts of labelled
texts by measure and threshold, so all labels are used and only counts reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import staged
from larder.tables import load

#: Words of a window that counts as repeated text.
REPEATED = 5
#: Measures that rules may use, computed from the counts of ``measure``.
MEASURES = {
    "words": "n_words",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def _repeated(words: Column) -> Column:
    """Words inside windows of REPEATED words that occur twice or more."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (REPEATED - 1), F.lit(0))),
                           lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, REPEATED)]))

    def covered(found: Column) -> Column:
        again = F.filter(found, lambda w, i: F.coalesce(F.get(found, i - 1)["h"] == w["h"], F.lit(False))
                         | F.coalesce(F.get(found, i + 1)["h"] == w["h"], F.lit(False)))
        return F.aggregate(F.array_sort(F.transform(again, lambda w: w["i"])),
                           F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lambda s, i: F.struct(
            (s["words"] + i + REPEATED - F.greatest(s["end"], i)).alias("words"), (i + REPEATED).alias("end")))["words"]

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _let(F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(windows(hashes), count)).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and the counts that the rules draw on.

    Words are runs without ASCII white space.  ``word_chars`` counts their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_capitals`` capital letters, ``n_lines`` the lines
    with a word, ``n_dup_lines`` those equal to an earlier line, and ``n_repeat_words`` the words in
    five-word windows found twice or more.  Null texts count as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = _let(F.filter(F.split("text", r"[\x20\x09-\x0D]+", -1), lambda w: w != ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated(w).alias("n_repeat_words")))
    dup = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                         (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return rows.select(
        F.col("id").alias(id_col), words.alias("words"), dup.alias("lines"),
        _without(F.col("text"), r"[\x20\x09-\x0D]+").alias("word_chars"),
        _without(F.col("text"), r"[^#*$%&|<>]+").alias("n_symbols"),
        _without(F.col("text"), r"[^\p{Lu}]+").alias("n_capitals")).select(
        id_col, "words.*", "lines.*", "word_chars", "n_symbols", "n_capitals")


def _thresholds(labelled: DataFrame) -> dict[str, list[float]]:
    """Candidate thresholds: percentiles of each measure, over all texts and over the bad ones."""
    steps = [i / 20 for i in range(1, 20)]
    row = labelled.agg(*[F.percentile_approx(m, steps).alias(m) for m in MEASURES], *[
        F.percentile_approx(F.when(F.col("bad"), F.col(m)), steps).alias(f"bad_{m}") for m in MEASURES]).first()
    return {m: sorted({*(row[m] or []), *(row[f"bad_{m}"] or [])}) for m in MEASURES}


def _place(name: str, thresholds: list[float]) -> Column:
    """How many thresholds lie below a measure."""
    below = F.filter(F.array(*map(F.lit, thresholds)).cast("array<double>"), lambda t: t < F.col(name))
    return F.struct(F.lit(name).alias("measure"), F.size(below).alias("place"))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]], least: int) -> str | None:
    """The condition that gains most information on the bad texts, among those covering ``least``."""
    counts: dict[str, dict[bool, dict[int, int]]] = defaultdict(lambda: {True: defaultdict(int), False: defaultdict(int)})
    placed = rows.select("bad", F.inline(F.array(*[_place(m, t) for m, t in thresholds.items() if t])))
    for name, place, bad, n in placed.groupBy("measure", "place", "bad").count().collect():
        counts[name][bad][place] = n
    best, gain = None, 0.0
    for name in sorted(counts):
        all_bad, all_good = (sum(counts[name][kind].values()) for kind in (True, False))
        for i, threshold in enumerate(thresholds[name]):
            bad, good = (sum(n for place, n in counts[name][kind].items() if place > i) for kind in (True, False))
            for sign, p, n in ((">", bad, good), ("<=", all_bad - bad, all_good - good)):
                if p >= least and n < all_good:
                    found = p * (log2(p / (p + n)) - log2(all_bad / (all_bad + all_good)))
                    if found > gain:
                        best, gain = f"{name} {sign} {threshold!r}D", found
    return best


def _pruned(rule: list[str], rows: DataFrame) -> tuple[list[str], int, int]:
    """The shortest best beginning of a rule on texts set aside, with the bad and good ones it covers."""
    counts = rows.agg(*[F.count_if(F.expr(" and ".join(rule[:k])) & (F.col("bad") == bad))
                        for k in range(1, len(rule) + 1) for bad in (True, False)]).first()
    pairs = list(zip(counts[::2], counts[1::2], strict=True))
    worth = [(p - n) / max(p + n, 1) for p, n in pairs]
    k = worth.index(max(worth))
    return rule[:k + 1], *pairs[k]


def learn(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.97,
          least: int = 5) -> list[str]:
    """An ordered list of SQL conditions, each of which rejects a document.

    ``labelled`` has ``fold`` (0 to 2; 0 is set aside for pruning), ``bad`` and the measures.  A rule
    must reject ``least`` bad texts in training and be right with ``precision`` on the texts set
    aside.  Without bad or without good texts the list is empty.
    """
    rules: list[str] = []
    thresholds = _thresholds(labelled)
    if not any(thresholds.values()):
        return rules
    rest = labelled
    while len(rules) < max_rules:
        rule: list[str] = []
        rows = rest.where("fold != 0")
        while len(rule) < max_conditions and (condition := _best_condition(rows, thresholds, least)):
            rule.append(condition)
            rows = rows.where(condition)
        if not rule:
            break
        rule, bad, good = _pruned(rule, rest.where("fold = 0"))
        if bad < precision * (bad + good) or not bad:
            break
        rules.append(" and ".join(rule))
        rest = rest.where(f"not ({rules[-1]})")
    return rules


def verdict(rules: list[str]) -> Column:
    """The number of the first rule that rejects a document, or null, as one conditional expression."""
    number = F.lit(None).cast("int")
    for i in range(len(rules), 0, -1):
        number = F.when(F.expr(rules[i - 1]), F.lit(i)).otherwise(number)
    return number


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          quality_col: str = "quality", label_id: str | None = None) -> DataFrame:
    """The measures of every row of ``docs`` with ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` rejects texts with under ten words, or with over a fifth of their words in
    repeated windows.  The learned rules reject others; ``rule`` names the first that applies.
    ``labels`` gives some ids a quality of 0 or 1; other values and unknown ids are not used.
    Without labels only the fixed limits reject.  ``label_id`` names the field of a composite id
    that labels go by.
    """
    measured = staged(measure(docs, id_col, text_col).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))), "text-measures")
    shares = {name: F.expr(f"cast({formula} as double)") for name, formula in MEASURES.items()}
    own = F.col(label_id or id_col)
    known = labels.select(F.col(id_col).alias("_id"), (F.col(quality_col) == 0).alias("bad")).where(F.col(quality_col).isin(0, 1))
    labelled = staged(measured.where("not base_failed").join(known, own == F.col("_id")).select(
        "bad", F.pmod(F.crc32(own.cast("string")), F.lit(3)).alias("fold"),
        *[c.alias(name) for name, c in shares.items()]), "labelled-measures")
    judged = measured.withColumns(shares).withColumn("rule", F.when(~F.col("base_failed"), verdict(learn(labelled))))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*MEASURES)


def run_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with rules learned from ``labels``."""
    judged = judge(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
