"""Quality classifier by co-training.

Two classifiers see different sides of a document: one the words of its text, the other the fields of
its record and the page's layout.  Both start from labelled documents.  In each round both score all
unlabelled documents, and those that one is sure of join what the other learns from.
At the end both scores are calibrated together on labelled documents that neither learned from.

Scoring runs on the cluster; the models are small enough to be fitted where the job is planned, from samples whose
sizes are parameters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import hash_axis, in_slices, materialise
from cadenza.sources.tables import load

#: Words and record fields are told apart by a hash of these many values.
WORDS, FIELDS = 1 << 16, 64
_SEEN = "_cadenza_seen"


@dataclass
class Linear:
    """Log-odds: the sum of a row's weighted features plus ``bias``."""

    weights: np.ndarray
    bias: float


@dataclass
class QualityModel:
    """A classifier for each view and the one that joins their log-odds; None without labels of both kinds."""

    content: Linear
    page: Linear
    joint: Linear

    def odds(self, seen: Views) -> np.ndarray:
        """The log-odds of both views."""
        return np.column_stack((seen.content(self.content), seen.page @ self.page.weights + self.page.bias))

    def chance(self, seen: Views) -> np.ndarray:
        return _chance(self.odds(seen) @ self.joint.weights + self.joint.bias)


@dataclass
class Views:
    """Documents as their classifiers see them: distinct words of row i are ``words[ends[i]:ends[i + 1]]``."""

    words: np.ndarray
    ends: np.ndarray
    page: np.ndarray

    @staticmethod
    def of(seen: pa.StructArray) -> Views:
        words, layout, fields = (seen.field(name) for name in ("words", "layout", "fields"))
        values = layout.flatten().to_numpy(zero_copy_only=False).reshape(len(seen), -1)
        record = np.zeros((len(seen), FIELDS))
        np.add.at(record, (np.arange(len(seen)).repeat(2), fields.flatten().to_numpy()), 1)
        ends = np.concatenate(([0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))))
        return Views(words.flatten().to_numpy(), ends, np.column_stack((values, record)))

    def content(self, model: Linear) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(model.weights[self.words])))
        return np.diff(sums[self.ends]) + model.bias

    def __add__(self, more: Views) -> Views:
        return Views(np.concatenate((self.words, more.words)), np.concatenate((self.ends, self.ends[-1] + more.ends[1:])),
                     np.concatenate((self.page, more.page)))


def _with_views(docs: DataFrame) -> DataFrame:
    """Add what the views see: the words that occur, the layout, and the record's source and language."""
    text = F.coalesce("text", F.lit(""))
    words = F.split(F.lower(text), r"\s+")
    size, n_words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
    lines = F.regexp_count(text, F.lit("\n")) + 1
    layout = [F.log1p(F.length(text)), F.log1p(lines), F.log1p(size / lines), F.log1p(size / n_words), F.size(F.array_distinct(words)) / n_words,
              F.regexp_count(text, F.lit(r"\p{Lu}")) / size, F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'-]")) / size]
    fields = [F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit(""))) for name in ("source", "lang")]
    code = lambda value, size: F.pmod(F.hash(value), F.lit(size))
    return docs.withColumn(_SEEN, F.struct(
        F.array_distinct(F.transform(words, lambda w: code(w, WORDS))).alias("words"), F.array(*[x.cast("float") for x in layout]).alias("layout"),
        F.array(*[code(field, FIELDS) for field in fields]).alias("fields")))


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _learn(times, back, scale: np.ndarray, good: np.ndarray, sparse: float, penalty: float = 0.01, steps: int = 120) -> Linear:
    """Logistic regression by accelerated proximal gradient steps.

    ``times`` multiplies the rows with weights, ``back`` their transpose with one value per row.  ``scale`` is each feature's
    standard deviation, by which the penalty is measured; ``sparse`` is the penalty's share that leaves features out.
    """
    n, inverse = len(good), np.divide(1.0, scale, out=np.zeros(len(scale)), where=scale > 1e-9)
    forth, backwards = lambda v: times(v[:-1] * inverse) + v[-1], lambda r: np.append(back(r) * inverse, r.sum())
    steepest = np.random.default_rng(0).standard_normal(len(scale) + 1)
    for _ in range(12):
        steepest = backwards(forth(steepest / np.linalg.norm(steepest))) / n
    rate = 1 / (0.3 * np.linalg.norm(steepest) + penalty)
    held = np.append(np.full(len(scale), penalty), 0.0)
    now = ahead = np.zeros(len(scale) + 1)
    pace = 1.0
    for _ in range(steps):
        slope = backwards(_chance(forth(ahead)) - good) / n + (1 - sparse) * held * ahead
        step = ahead - rate * slope
        step = np.sign(step) * np.maximum(np.abs(step) - rate * sparse * held, 0)
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        if slope @ (step - now) > 0:
            faster = pace = 1.0
        now, ahead, pace = step, step + (pace - 1) / faster * (step - now), faster
    return Linear(now[:-1] * inverse, float(now[-1]))


def _learn_content(seen: Views, good: np.ndarray, sparse: float) -> Linear:
    rows = np.arange(len(good)).repeat(np.diff(seen.ends))
    share = np.bincount(seen.words, minlength=WORDS) / len(good)
    return _learn(lambda w: seen.content(Linear(w, 0.0)), lambda r: np.bincount(seen.words, r[rows], WORDS), np.sqrt(share * (1 - share)), good, sparse)


def _learn_dense(rows: np.ndarray, good: np.ndarray, sparse: float = 0.0) -> Linear:
    middle = rows.mean(0)
    centred = rows - middle
    found = _learn(lambda w: centred @ w, lambda r: r @ centred, rows.std(0), good, sparse, steps=400)
    return Linear(found.weights, found.bias - float(middle @ found.weights))


def _scores(models: list[QualityModel], method: str, kind: str) -> Column:
    """An array of what ``method`` gives for each of the models."""

    @F.arrow_udf(f"array<{kind}>")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for seen in in_slices(batches):
            views = Views.of(seen)
            found = np.column_stack([getattr(model, method)(views) for model in models])
            yield pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())

    return scores(_SEEN)


def _sure_rows(rows: DataFrame, models: list[QualityModel], sure: float, most: int) -> tuple[Views, np.ndarray] | None:
    """Of all ``rows`` about ``most`` for each view, model and label that the view is sure of, with the log-odds of all views."""
    odds = rows.withColumn("odds", _scores(models, "odds", "double"))
    kinds = [(k, sign) for k in range(2 * len(models)) for sign in (1, -1)]
    told = [sign * F.get("odds", F.lit(k)) >= sure for k, sign in kinds]
    counts = odds.agg(*[F.count_if(t).alias(str(k)) for k, t in enumerate(told)]).first()
    chosen = F.lit(False)
    for t, n in zip(told, counts):
        chosen = chosen | t & (F.col("place") < most / max(n, 1))
    found = odds.where(chosen).select(_SEEN, "odds").toArrow().combine_chunks()
    if not len(found):
        return None
    return Views.of(found[_SEEN].chunk(0)), found["odds"].chunk(0).flatten().to_numpy().reshape(len(found), -1)


def fit(docs: DataFrame, labels: DataFrame, *, sample: int = 4000, told: int = 1000, rounds: int = 3, sure: float = 3.0,
        sparse: dict[str, float] | None = None) -> dict[str, QualityModel | None]:
    """Co-train a model for every column of ``labels`` beside ``doc_id`` (1 good, 0 bad; null: no label).

    Learns from about ``sample`` labelled documents.  In each round both views score all other documents; a view's own label
    counts for the other view where its log-odds are at least ``sure`` either way, for about ``told`` documents of each label.
    A fifth of the labelled documents is kept for calibration.  The samples follow from hashes of ids and texts, so documents
    without an id are drawn one by one.  ``sparse`` gives, for labels that few features tell, the share of the penalty that leaves features out.
    """
    names = [name for name in labels.columns if name != "doc_id"]
    place = lambda *values: hash_axis(*values, F.lit("sample")) / F.lit(float(1 << 62))
    labels = labels.where("doc_id is not null").select("doc_id", F.array(*[F.col(name).cast("double") for name in names]).alias("labels"))
    known = labels.where(place(F.col("doc_id")) < sample / max(1, labels.count())).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text", "source", "lang").join(F.broadcast(known), "doc_id", "left")
    rows = _with_views(rows).select("labels", place(F.col("doc_id"), F.col("text")).alias("place"), _SEEN)
    rows = materialise(rows, "quality")
    found = rows.where("labels is not null").orderBy("place").toArrow().combine_chunks()
    if not len(found):
        return dict.fromkeys(names)
    others = rows.where("labels is null")
    seen, drawn = Views.of(found[_SEEN].chunk(0)), found["place"].to_numpy()
    given = found["labels"].chunk(0).flatten().to_numpy(zero_copy_only=False).reshape(len(found), -1)

    def part(views: Views, chosen: np.ndarray) -> Views:
        sizes = np.diff(views.ends)
        return Views(views.words[chosen.repeat(sizes)], np.concatenate(([0], np.cumsum(sizes[chosen]))), views.page[chosen])

    checked = np.arange(len(drawn)) % 5 == 0
    learned = {}
    for k, name in enumerate(names):
        learn, check = (np.isfinite(given[:, k]) & side for side in (~checked, checked))
        if len(set(given[learn, k])) == 2:
            learned[name] = (part(seen, learn), given[learn, k], part(seen, check), given[check, k], (sparse or {}).get(name, 0.0))
    alone = Linear(np.ones(2), 0.0)
    models = {name: QualityModel(_learn_content(own, good, few), _learn_dense(own.page, good, few), alone)
              for name, (own, good, _, _, few) in learned.items()}
    for _ in range(rounds if models else 0):
        more = _sure_rows(others, list(models.values()), sure, told)
        if more is None:
            break
        for k, (name, (own, good, _, _, few)) in enumerate(learned.items()):
            by_content, by_page = (more[1][:, 2 * k + view] for view in range(2))
            from_content, from_page = (np.abs(odds) >= sure for odds in (by_content, by_page))
            models[name] = QualityModel(
                _learn_content(own + part(more[0], from_page), np.append(good, by_page[from_page] > 0), few),
                _learn_dense(np.concatenate((own.page, more[0].page[from_content])), np.append(good, by_content[from_content] > 0), few), alone)
    for name, (own, good, check, right, _) in learned.items():
        rows_, right = (check, right) if len(set(right)) == 2 else (own, good)
        models[name].joint = _learn_dense(models[name].odds(rows_), right)
    return {name: models.get(name) for name in names}


def score(docs: DataFrame, models: dict[str, QualityModel | None]) -> DataFrame:
    """Add a column for each model: the probability that a document is good, from its whole text and its record.

    A null text counts as empty, a null source or language as a value of its own.  A model that had no labels to
    learn from (None) gives every document 1.  Existing columns of these names are replaced.
    """
    learned = [name for name, model in models.items() if model]
    if learned:
        chances = _scores([models[name] for name in learned], "chance", "double")
        rows = _with_views(docs.select(F.struct("*").alias("doc"), "text", "source", "lang")).select("doc", chances.alias("chances"))
        found = {name: F.get("chances", F.lit(k)) for k, name in enumerate(learned)}
        docs = rows.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in found], *[c.alias(name) for name, c in found.items()])
    return docs.withColumns({name: F.lit(1.0) for name in models if name not in learned})


def accepted(good: str, clean: str, least: float = 0.5, least_clean: float = 0.7) -> Column:
    """Whether a document is good enough, and clean enough: toxic ones are the rarer, so a smaller suspicion rejects them."""
    return (F.col(good) >= least) & (F.col(clean) >= least_clean)


def fit_good_and_clean(docs: DataFrame, labels: DataFrame, good: str = "good", clean: str = "clean", **options) -> dict[str, QualityModel | None]:
    """Models of both labels, ``quality`` and ``toxic``: what is good, and what is not toxic.  A few words tell the latter."""
    return fit(docs, labels.select("doc_id", F.col("quality").alias(good), (1 - F.col("toxic")).alias(clean)), sparse={clean: 0.5}, **options)


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that are of good quality and not toxic; the columns stay the same."""
    names = ("_cadenza_good", "_cadenza_clean")
    return score(docs, fit_good_and_clean(docs, labels, *names, **options)).where(accepted(*names)).select(*docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probabilities of being good and of being toxic, and whether it is accepted."""
    docs, labels = load(spark, base_dir, "documents"), load(spark, base_dir, "labels")
    found = score(docs.select("doc_id", "text", "source", "lang"), fit_good_and_clean(docs, labels))
    return found.select("doc_id", F.col("good").alias("quality"), (1 - F.col("clean")).alias("toxicity"), accepted("good", "clean").alias("accepted"))
