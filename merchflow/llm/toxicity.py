"""Toxicity scores learned by weak supervision.

1.  Lexicons are mined from a bounded sample of labelled documents, one of each group of near
    copies: words and word beginnings that toxic texts use far more often than chance allows.
2.  Many simple voters (each lexicon in parts, a fixed list of insults, patterns of shouting
    and direct address, and the annotators) vote toxic, clean or nothing on every sampled
    document.
3.  A generative model estimates each voter's accuracy by expectation-maximisation, and
    which voters err together; those share one vote's weight.
4.  A linear classifier over the lexicons' entries learns the model's posterior labels, and
    scores every document in one pass.

Scores depend on the text alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.simhash_dedup import near_duplicates
from merchflow.llm.staging import documents, staged
from merchflow.session import ship_package

#: Most labelled documents that the lexicons, the label model and the classifier are fitted on.
SAMPLE_DOCUMENTS = 20_000
#: The evidence (log-likelihood ratio) that a lexicon entry needs beyond the logarithm of the
#: number of entries tried, which chance alone would reach.
EVIDENCE = 3.0
#: Bits by which the fingerprints of two sampled documents differ at most if one is a copy.
COPY_DISTANCE = 10
THRESHOLD = 0.3

#: English insults that count whatever the labels say.
INSULTS = ("idiot moron stupid dumb loser pathetic worthless disgusting trash scum clown garbage filth vermin "
           "imbecile jerk creep coward parasite degenerate bastard bitch asshole").split()

_WORD = re.compile(r"[^\W\d_]+")
_BUCKETS = 1 << 22
#: Lengths of word beginnings that are entries; 0 stands for the whole word.
_STEMS = (0, 4, 5, 6)


def word_entries(word: str) -> list[int]:
    """Numbers of the lexicon entries that a lower-case word stands for."""
    return [zlib.crc32(f"{n}{word[:n or None]}".encode()) % _BUCKETS for n in _STEMS if not n or len(word) > n]


def _entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, toxic) to the numbers of toxic and of all documents with each entry."""
    counts = np.zeros((2, _BUCKETS), np.int32)
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            found = np.unique(np.array([e for w in set(_WORD.findall(text.lower())) for e in word_entries(w)], np.int64))
            counts[1, found] += 1
            if toxic:
                counts[0, found] += 1
    # Entries that no toxic text of this task has may well stand in toxic texts of another.
    used = np.flatnonzero(counts[1])
    for at in range(0, len(used), 100_000):
        some = used[at:at + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[0, some].astype(np.int64)),
                                          pa.array(counts[1, some].astype(np.int64))], ["entry", "toxic", "n"])


def patterns(text: str) -> tuple[int, int, int]:
    """Votes of the pattern voters: insults, shouting, direct address with exclamation."""
    words = _WORD.findall(text)
    capitals = sum(w.isupper() and len(w) > 1 for w in words)
    lower = {w.lower() for w in words}
    return (1 if lower.intersection(INSULTS) else -1, 1 if len(words) > 5 and capitals > len(words) / 2 else -1,
            1 if "!" in text and lower.intersection(("you", "your", "du", "tu", "vous")) else -1)


def _sample_features(lexicon: np.ndarray):
    """(text, toxic) to the lexicon entries with their counts, the patterns' votes and the label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, counts, votes = [], [], []
            for text in batch.column("text").to_pylist():
                all_ = np.array([e for w in set(_WORD.findall(text.lower())) for e in word_entries(w)], np.int64)
                at = np.minimum(np.searchsorted(lexicon, all_), max(len(lexicon) - 1, 0))
                found, times = np.unique(at[lexicon[at] == all_] if len(lexicon) else all_[:0], return_counts=True)
                entries.append(found.tolist())
                counts.append(times.tolist())
                votes.append(list(patterns(text)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64())),
                 pa.array(votes, pa.list_(pa.int64())), batch.column("toxic")], ["entries", "counts", "votes", "toxic"])

    return run


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior chance of label 1 for each row of ``votes`` (1, 0 or -1 for none), and voters' weights.

    Voters are taken as independent given the label, up to their weights: a voter whose
    errors go along with those of others shares its vote with them.
    """
    n, voters = votes.shape
    spread = np.maximum(votes.std(axis=0), 1e-9)
    alike = np.abs(np.cov(votes.T, bias=True).reshape(voters, voters) / np.outer(spread, spread)) > 0.9
    np.fill_diagonal(alike, True)
    weights = 1 / alike.sum(axis=1)  # voters that say the same start with one vote
    posterior = np.clip((votes == 1) @ weights / np.maximum((votes >= 0) @ weights, 1e-9), 0.02, 0.98)
    for step in range(rounds):
        ratios, residual = [], np.zeros((n, voters))
        for v in range(voters):
            one = np.array([(posterior * (votes[:, v] == x)).sum() + 0.5 * (x < 1) + 0.5 for x in (-1, 0, 1)])
            nil = np.array([((1 - posterior) * (votes[:, v] == x)).sum() + 0.5 * (x < 1) + 0.5 for x in (-1, 0, 1)])
            one, nil = one / one.sum(), nil / nil.sum()
            ratios.append(np.log(one / nil))
            residual[:, v] = (votes[:, v] == 1) - (posterior * one[2] + (1 - posterior) * nil[2])
        if step % 10 == 0:
            spread = np.sqrt((residual ** 2).mean(axis=0)) + 1e-9
            together = np.abs((residual.T @ residual) / n / np.outer(spread, spread))
            np.fill_diagonal(together, 0)
            weights = 1 / (1 + np.where(together > 0.2, together, 0).sum(axis=1))
        logit = np.full(n, np.log(prior / (1 - prior)))
        for v in range(voters):
            logit += weights[v] * ratios[v][votes[:, v] + 1]
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior, weights


def fit_linear(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, size: int, labels: np.ndarray,
               ridge: float = 0.05, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels from sparse features, by accelerated gradient descent."""
    weights, bias = np.zeros(size), float(np.log(labels.mean() / (1 - labels.mean())))
    speed, bias_speed, n = np.zeros(size), 0.0, len(labels)
    reach = np.bincount(columns, values ** 2, size) + 1.0  # curvature of each weight
    for _ in range(steps):
        z = np.bincount(rows, weights[columns] * values, n) + bias
        wrong = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        speed = 0.9 * speed - (np.bincount(columns, wrong[rows] * values, size) + ridge * weights) / reach
        bias_speed = 0.9 * bias_speed - wrong.mean()
        weights, bias = weights + 0.1 * speed, bias + 0.1 * bias_speed
    return weights, bias


class Model:
    """Lexicon entries (sorted), their weights and the bias."""

    def __init__(self, lexicon: np.ndarray, weights: np.ndarray, bias: float):
        self.weight = dict(zip(lexicon.tolist(), weights.tolist()))
        self.bias = bias
        self.known: dict[str, float] = {}

    def score(self, text: str) -> float:
        known, total = self.known, self.bias
        words = set(_WORD.findall(text.lower()))
        for w in words.difference(known):
            known[w] = sum(self.weight.get(e, 0.0) for e in word_entries(w))
        total += sum(map(known.__getitem__, words))
        if len(known) > 500_000:
            known.clear()
        return float(1 / (1 + np.exp(-min(max(total, -30), 30))))


def fit(labelled: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit a model on ``labelled`` (text, toxic) rows, of which at most ``most`` are expected."""
    spark = labelled.sparkSession
    ship_package(spark)
    drawn = staged(labelled.select(F.xxhash64("text").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                                   F.col("toxic").cast("int").alias("toxic")).where("toxic is not null"),
                   "labelled-documents")
    # Copies of one toxic text, even much edited ones, would make all its words look toxic.
    copies = near_duplicates(drawn, distance=COPY_DISTANCE).where("doc_id = component_id").select("doc_id").distinct()
    sample = staged(drawn.join(F.broadcast(copies), "doc_id").groupBy("doc_id").agg(
        F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("doc_id"), "labelled-sample")
    n, toxic = (int(x or 0) for x in sample.agg(F.count("toxic"), F.sum("toxic")).first())
    if not toxic or toxic == n:
        share = (toxic + 0.5) / (n + 1) if n else 0.0
        return Model(np.zeros(0, np.int64), np.zeros(0), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    prior = toxic / n
    counts = staged(sample.coalesce(8).mapInArrow(_entry_counts, "entry long, toxic long, n long")
                    .groupBy("entry").agg(F.sum("toxic").alias("k"), F.sum("n").alias("n")).where("k > 0"), "entry-counts")
    least = EVIDENCE + float(np.log(max(counts.count(), 1)))
    k, m = F.col("k"), F.col("n")
    rate = k / m
    evidence = k * F.log(rate / prior) + F.when(k < m, (m - k) * F.log((1 - rate) / (1 - prior))).otherwise(0.0)
    # Odds, as no share can be twice that of a balanced set of labels.
    telling = k * (1 - prior) >= 2 * prior * (m - k)
    chosen = (counts.withColumn("evidence", evidence).where(telling & (F.col("evidence") > least))
              .collect())  # as many as the bounded sample supports
    chosen.sort(key=lambda r: r["entry"])
    lexicon = np.array([r["entry"] for r in chosen], np.int64)
    pure = np.array([r["k"] / r["n"] for r in chosen])
    rows = sample.mapInArrow(_sample_features(lexicon),
                             "entries array<long>, counts array<long>, votes array<long>, toxic int").toPandas()
    sizes = rows["entries"].map(len).to_numpy(np.int64)
    row = np.repeat(np.arange(len(rows)), sizes)
    column = np.concatenate([np.zeros(0, np.int64), *rows["entries"]]).astype(np.int64)
    value = np.concatenate([np.zeros(0), *rows["counts"]]).astype(float)
    parts = 8
    lexical = np.zeros((len(rows), parts), np.int64)
    strong = pure[column] > 0.5 if len(column) else np.zeros(0, bool)
    np.maximum.at(lexical, (row[strong], lexicon[column[strong]] % parts), 1)
    votes = np.c_[lexical, np.array(rows["votes"].tolist()).reshape(len(rows), -1), rows["toxic"].to_numpy()]
    posterior, _ = label_model(votes, prior)
    weights, bias = fit_linear(row, column, value, len(lexicon), np.clip(posterior, 0.001, 0.999))
    return Model(lexicon, weights, bias)


def _scores(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(x.as_py()) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(scores, pa.float64())],
                [*(c for c in batch.schema.names if c != "text"), "score"])

    return run


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every row; null texts score as empty ones, just below the share of toxic labels or so."""
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _scores(model), f"doc_id {kind}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_labels(spark: SparkSession, docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit on the texts of up to ``most`` labelled documents that are not held out, chosen by a hash of their id."""
    chosen = (labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most))
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), most)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    docs = documents(spark, folder)
    model = fit_on_labels(spark, docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that score under the threshold, with all their columns."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    bad = score(keyed.select(F.col("_row").alias("doc_id"), "text"), model).where(F.col("score") >= THRESHOLD)
    return keyed.join(bad.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")
