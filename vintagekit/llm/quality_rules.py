"""Quality rules whose cutoffs are certified on labelled documents.

Every text is measured once: words, symbols, repeated lines, repeated word windows,
echoed and capitalised words.  Two fixed base rules fail very short and mostly repeated
texts.  The other rules reject a text when one of its rates lies above a cutoff, and the
cutoffs come from documents labelled good or bad:

* strata (languages) are judged apart, over all labelled documents of the table; those with
  too few good documents for that are judged together, as one stratum;
* a hash of the document ids splits the labelled ones into two halves.  The first half
  proposes: for each rate the cutoff with the best balance of bad and good documents rejected,
  the loosest of equals, and the rates in order of that balance;
* the second half decides: an exact binomial test must show, at the error level, that all
  rules taken so far *together* reject fewer than ``FALSE_REJECTIONS`` of the good documents of
  the stratum.  Rules are added in the proposed order until the first failure, so that only
  the strata multiply the tests; the error level is divided by their number.

The promise therefore holds for everything that cutoffs reject in a stratum, not rule by rule.
For strata judged together it is coarser: it holds for their good documents as a whole, and a
single one of them may lose a larger share.  Where even together they have too few good
documents to certify anything, they keep the base rules only.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import keep_rows, slices, stored, texts
from vintagekit.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Each rate, as (part, whole) of the measures below.
RATES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "echoed_words": ("n_echoes", "n_words"),
    "capital_words": ("n_capitals", "n_words"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_echoes", "n_capitals")
CUTOFFS = tuple(k / 20 for k in range(19, 0, -1))  # loosest first
#: Good documents that all cutoffs together may reject in a stratum, and the chance that any such promise fails.
FALSE_REJECTIONS, ERROR_LEVEL = 0.01, 0.05
#: A good document lost weighs as much as so many bad ones kept.
GOOD_WEIGHT = 20

_BLANKS = " \t\n\v\f\r"


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    n = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    if len(numbers) == len(words):
        return 0
    pairs = np.unique(n[:-1] * len(numbers) + n[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(numbers) + n[2:], return_inverse=True, return_counts=True)
    twice = count[window] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : len(words) - 2 + shift] |= twice
    return int(inside.sum())


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of one text.  Words are split at ASCII white space only."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, _BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        sum(map(bytes.__eq__, words, words[1:])),
        sum(len(w) > 1 and w.isupper() for w in words),
    )


def base_fails(n_words: int, n_repeat_words: int) -> bool:
    """Too short, or more than half of the words repeated."""
    return n_words < LEAST_WORDS or n_repeat_words > MOST_REPEATED * n_words


def measured(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """``doc_id, stratum`` and the measures of every row; a null text is an empty one."""
    schema = pa.schema([("doc_id", pa.int64()), ("stratum", pa.string()), *((m, pa.int64()) for m in MEASURES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = zip(*map(measure, texts(batch, "text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"),
                                              *(pa.array(column, pa.int64()) for column in found)], schema=schema)

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                         F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"))
    return narrow.mapInArrow(run, "doc_id long, stratum string, " + ", ".join(f"{m} long" for m in MEASURES))


def rejects_few(rejected: int, good: int, most: float, level: float) -> bool:
    """Whether ``rejected`` of ``good`` shows, at the error ``level``, a true share below
    ``most``: the exact binomial chance of so few rejections at that share."""
    if good == 0 or rejected >= most * good:
        return False
    log = [math.lgamma(good + 1) - math.lgamma(i + 1) - math.lgamma(good - i + 1)
           + i * math.log(most) + (good - i) * math.log1p(-most) for i in range(rejected + 1)]
    return math.fsum(map(math.exp, log)) <= level


def judged_apart(good: Mapping[str, int], most: float, error_level: float) -> list[str]:
    """The strata with enough good documents for cutoffs of their own, when all others share one more set of tests."""
    ranked = sorted(good, key=lambda s: (-good[s], s))
    for n in range(len(ranked), 0, -1):
        if rejects_few(0, good[ranked[n - 1]], most, error_level / (n + (n < len(ranked)))):
            return ranked[:n]
    return []


def _balance(good: int, bad: int) -> int:
    return bad - GOOD_WEIGHT * good


def proposed_cutoffs(cells: Iterable[Row]) -> list[tuple[str, float]]:
    """(rate, cutoff) with the best balance for each rate that has a good one, best first.

    ``cells`` count ``good`` and ``bad`` documents by ``rate`` and by how many cutoffs they lie ``above``.
    """
    cells, found = list(cells), []
    for rate in RATES:
        # CUTOFFS descend: a row above cutoff k is above all stricter ones, so its cell is len(CUTOFFS) - k or more.
        over = [[r for r in cells if r.rate == rate and r.above >= len(CUTOFFS) - k] for k in range(len(CUTOFFS))]
        balances = [_balance(sum(r.good for r in rows), sum(r.bad for r in rows)) for rows in over]
        best = max(balances)
        if best > 0:
            found.append((best, rate, CUTOFFS[balances.index(best)]))
    return [(rate, cutoff) for _, rate, cutoff in sorted(found, key=lambda f: -f[0])]


def certified_cutoffs(measures: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", label_col: str = "quality",
                      false_rejections: float = FALSE_REJECTIONS, error_level: float = ERROR_LEVEL,
                      ) -> dict[str, dict[str, float]]:
    """{stratum: {rate: cutoff}} from all labelled rows that pass the base rules.

    Spark counts good and bad rows by stratum, rate and cutoff cell, then good rows by the
    first proposed rule that rejects them; only these counts reach the driver.  Rows without
    a label don't count, and a document labelled twice counts twice, in one half.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("_good")).where("_good is not null")
    passed = (F.col("n_words") >= LEAST_WORDS) & (F.col("n_repeat_words") <= MOST_REPEATED * F.col("n_words"))
    held = stored(measures.join(known, "doc_id").where(passed).withColumn("_tests", F.xxhash64("doc_id") % 2 == 0), "quality-labelled")
    good, bad = F.count(F.when(F.col("_good") == 1, 1)).alias("good"), F.count(F.when(F.col("_good") != 1, 1)).alias("bad")

    sizes = {r.stratum: r.good for r in held.groupBy("stratum").agg(F.count(F.when(F.col("_tests") & (F.col("_good") == 1), 1)).alias("good")).collect()}
    apart = judged_apart(sizes, false_rejections, error_level)
    groups = [{s} for s in apart] + [g for g in [sizes.keys() - set(apart)] if g]

    cells = F.array(*[F.struct(F.lit(name).alias("rate"), sum(
        (F.col(part) > F.col(whole) * c).cast("int") for c in CUTOFFS).alias("above")) for name, (part, whole) in RATES.items()])
    counts = held.where("not _tests").select("stratum", "_good", F.inline(cells)).groupBy("stratum", "rate", "above").agg(good, bad).collect()
    rules = [proposed_cutoffs(r for r in counts if r.stratum in group) for group in groups]

    first = F.lit(None).cast("int")  # the first rule that rejects a row, in the order of its group
    for group, proposed in zip(groups, rules):
        for k, (rate, cutoff) in reversed(list(enumerate(proposed))):
            part, whole = RATES[rate]
            first = F.when(F.col("stratum").isin(*group) & (F.col(part) > F.col(whole) * cutoff), k).otherwise(first)
    lost = held.where("_tests and _good = 1").groupBy("stratum", first.alias("rule")).count().where("rule is not null").collect()

    out: dict[str, dict[str, float]] = {s: {} for s in sizes}
    for group, proposed in zip(groups, rules):
        for k, (rate, cutoff) in enumerate(proposed):
            rejected = sum(r["count"] for r in lost if r.stratum in group and r.rule <= k)
            if not rejects_few(rejected, sum(sizes[s] for s in group), false_rejections, error_level / len(groups)):
                break
            for stratum in group:
                out[stratum][rate] = cutoff
    return out


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    Repeated rows are measured each for itself; an empty table gives no rows.
    """
    measures = stored(measured(docs), "quality-measures")
    cutoffs = certified_cutoffs(measures, labels)
    over = F.lit(False)
    for stratum, rates in sorted(cutoffs.items()):
        for rate, cutoff in sorted(rates.items()):
            part, whole = RATES[rate]
            over = over | ((F.col("stratum") == stratum) & (F.col(part) > F.col(whole) * cutoff))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measures.withColumn("base_failed", failed).withColumn("kept", ~failed & ~over)


def keep_good(docs: DataFrame, cutoffs: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    def judge(batch: pa.RecordBatch) -> list[bool]:
        kept = []
        for text, stratum in zip(texts(batch, "text"), batch.column("lang").to_pylist()):
            m = dict(zip(MEASURES, measure(text)))
            over = any(m[RATES[rate][0]] > m[RATES[rate][1]] * cutoff for rate, cutoff in cutoffs.get(stratum or "", {}).items())
            kept.append(not over and not base_fails(m["n_words"], m["n_repeat_words"]))
        return kept

    return keep_rows(docs, judge)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every stored document."""
    found = quality_verdicts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
