"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another: each model sees which terms a text holds
and the probabilities of all earlier categories.  For training, these probabilities are
predicted out of fold, so that a later model learns from values as uncertain as those
it gets for new texts.

Where texts are labelled toxic or not and nothing more, the earlier categories are learned
too: two kinds of toxic text, split where the terms of the labelled toxic texts differ most.

Terms are whole words, word beginnings, which catch inflected and compound forms, and beginnings
that several different words share.  Spark counts the terms of the labelled sample and keeps
those that tell toxic from other texts beyond doubt; the models over these few terms are
fitted on the driver.  No word is given in advance, so every language is learned alike.
Scoring reads whole texts in one pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import keep_rows, slices, stored, texts
from vintagekit.sources.tables import read_table

#: Labelled documents used for training; more are left out by a hash of their id.
MOST_EXAMPLES = 20_000
MOST_TERMS = 256
#: Evidence asked of a term: a chi-square value that chance passes once in a million terms.
LEAST_EVIDENCE = 24
PREFIXES = (4, 6)  # letters in a word beginning
FOLDS = 3
RIDGE = 0.01
#: The chain for tables that label toxicity only: two learned kinds, then the label itself.
CATEGORIES = ("kind_1", "kind_2", "toxic")

_WORD = re.compile(r"\w+")


def terms(text: str) -> set[str]:
    """Different lower-case words of a text and the beginnings of longer ones (``abcd*``, and
    ``abcd**`` where several words share one)."""
    words = set(_WORD.findall(text.lower()))
    found = set(words)
    for size in PREFIXES:
        for start, n in Counter(w[:size] for w in words if len(w) > size).items():
            found.add(start + "*")
            if n > 1:
                found.add(start + "**")
    return found


@dataclass(frozen=True)
class Chain:
    """A fitted chain: weights by category over terms, earlier categories and a constant."""

    terms: tuple[str, ...]
    weights: tuple[np.ndarray, ...]
    cutoff: float

    def probabilities(self, found: np.ndarray) -> np.ndarray:
        """Category probabilities for rows of a 0/1 matrix over ``terms``."""
        earlier = np.empty((len(found), 0))
        for w in self.weights:
            earlier = np.column_stack([earlier, _sigmoid(_with(found, earlier) @ w)])
        return earlier

    def score(self, batch_texts: Sequence[str]) -> np.ndarray:
        where = {t: k for k, t in enumerate(self.terms)}
        found = np.zeros((len(batch_texts), len(where)))
        for row, text in zip(found, batch_texts):
            row[[where[t] for t in where.keys() & terms(text)]] = 1
        return self.probabilities(found)


def _with(found: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return np.column_stack([found, earlier, np.ones(len(found))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 12) -> np.ndarray:
    """Logistic regression with a ridge penalty, by Newton steps."""
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], RIDGE * len(x) / 100)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = _sigmoid(x @ w)
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(curve + np.diag(ridge + 1e-6), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def best_cutoff(p: np.ndarray, y: np.ndarray) -> float:
    """The cutoff with the fewest errors, in the middle of the widest range that has them."""
    order = np.argsort(p, kind="stable")
    p, y = p[order], y[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    edges = np.concatenate([[0.0], p, [1.0]])
    width = np.where(errors == errors.min(), edges[1:] - edges[:-1], -1)
    k = int(width.argmax())
    return float((edges[k] + edges[k + 1]) / 2)


def kinds(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Two 0/1 columns that part the toxic rows by the sign of their first principal component."""
    held = x[toxic == 1]
    centred = held - held.mean(0)
    side = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1] > 0 if x.shape[1] else np.zeros(len(held), bool)
    out = np.zeros((len(x), 2))
    out[toxic == 1] = np.column_stack([side, ~side])
    return out


def fit_chain(x: np.ndarray, y: np.ndarray, fold: np.ndarray, names: Sequence[str]) -> Chain:
    """Fit one model a column of ``y``, in order; ``fold`` numbers the rows' folds."""
    earlier, weights = np.empty((len(x), 0)), []
    for target in y.T:
        inputs, held_out = _with(x, earlier), np.zeros(len(x))
        for k in np.unique(fold):
            inside = fold != k
            held_out[~inside] = _sigmoid(inputs[~inside] @ fit_linear(inputs[inside], target[inside])) if inside.any() else 0
        weights.append(fit_linear(inputs, target))
        earlier = np.column_stack([earlier, held_out])
    return Chain(tuple(names), tuple(weights), best_cutoff(earlier[:, -1], y[:, -1]))


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], *, id_col: str = "doc_id",
                text_col: str = "text", most_examples: int = MOST_EXAMPLES) -> Chain | None:
    """Fit a chain on documents labelled 0 or 1 in the columns ``categories``, in order; a
    single one gets its two ``kinds`` as earlier categories.

    At most ``most_examples`` labelled rows are used.  Rows with a null label are left out,
    and texts with the same terms and labels count once.
    None where no row of the last category is labelled 1, so that nothing can be learned.
    """
    wanted = labels.select(F.col(id_col).alias("_id"), *[F.col(c).cast("int") for c in categories]).dropna()
    sample = wanted.orderBy(F.xxhash64("_id"), "_id").limit(most_examples)  # some MB at most, so it may be broadcast
    schema = pa.schema([("row", pa.int64()), *((c, pa.int32()) for c in categories), ("terms", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([sorted(terms(t)) for t in texts(batch, "text")], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(batch.column(c) for c in categories), found], schema=schema)

    joined = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "_id")
    found = joined.select(F.xxhash64("_id").alias("row"), *categories, "text").mapInArrow(
        run, "row long, " + ", ".join(f"{c} int" for c in categories) + ", terms array<string>")
    examples = stored(found.groupBy("terms", *categories).agg(F.min("row").alias("row")), "toxicity-examples")
    last = F.col(categories[-1])
    total = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(last), F.lit(0)).alias("toxic")).first()
    if not total.toxic:
        return None
    share = total.toxic / total.n
    n, toxic = F.count(F.lit(1)), F.sum("y")
    # Likelihood ratio of the term's own share of toxic texts against the share in the whole sample.
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    evidence = 2 * (part(toxic, n * share) + part(n - toxic, n * (1 - share)))
    counts = examples.select(last.alias("y"), F.explode("terms").alias("term")).groupBy("term").agg(evidence.alias("evidence"))
    chosen = [r.term for r in counts.where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "term").limit(MOST_TERMS).collect()]
    places = F.array([F.lit(t) for t in chosen]) if chosen else F.array().cast("array<string>")
    rows = examples.select("row", *categories, F.array_intersect("terms", places).alias("terms")).collect()
    where = {t: k for k, t in enumerate(chosen)}
    x = np.zeros((len(rows), len(chosen)))
    for k, r in enumerate(rows):
        x[k, [where[t] for t in r.terms]] = 1
    y = np.array([[r[c] for c in categories] for r in rows], float)
    if len(categories) == 1:
        y = np.column_stack([kinds(x, y[:, 0]), y])
    return fit_chain(x, y, np.array([r.row % FOLDS for r in rows]), chosen)


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> Chain | None:
    """The chain over ``CATEGORIES``, from stored documents and their toxic labels."""
    return train_chain(docs, labels, CATEGORIES[-1:])


def toxicity_scores(docs: DataFrame, chain: Chain | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, a probability for each of ``CATEGORIES``, and ``kept``.

    Null and empty texts hold no term.  Without a chain all probabilities are 0 and all
    documents are kept.  Repeated rows are scored alike; an empty table gives no rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((c, pa.float64()) for c in CATEGORIES), ("kept", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p = chain.score(texts(batch, "text")) if chain else np.zeros((batch.num_rows, len(CATEGORIES)))
            kept = p[:, -1] < chain.cutoff if chain else np.ones(batch.num_rows, bool)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, p.T), pa.array(kept)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} double" for c in CATEGORIES) + ", kept boolean")


def keep_civil(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """The documents that the chain doesn't find toxic, with all their columns."""
    return docs if chain is None else keep_rows(docs, lambda b: chain.score(texts(b, "text"))[:, -1] < chain.cutoff)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every stored document."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity_scores(docs, toxicity_chain(docs, read_table(spark, tables_dir, "labels")))
