"""Mixing sources to target weights.

The corpus is counted in cells of source, language and topic. Iterative
proportional fitting (raking) scales the cells in turn until their token counts
meet a target share for every source, every language and every topic at once,
while keeping what the data says about their combinations. The factor of a cell
then gives the probability with which each of its documents is sampled.

Cells, and the factors of their sources, stay in Spark tables, so sources may be as
many as web hosts.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableside.session import work_dir

DIMENSIONS = ("source", "lang", "topic")
STEM_BYTES = 6
FEATURES = 1024
NO_TOPIC = -1
TOLERANCE = 1e-3
SWEEPS = 5
LEAST_GAIN = 0.01
TEXTS = 1_000
#: Learning topics ends once a round makes texts and centres less than this share more alike.
TOPIC_GAIN = 1e-3
ROUNDS = 50
#: Texts drawn as possible centres for each topic, in each of as many rounds.
CANDIDATES, DRAWS = 2, 3
SCALE = 1 << 24
#: How often a document may stand in the mixture.
MOST_COPIES = 16
SEED = 42
LOG = logging.getLogger(__name__)


class TopicModel(NamedTuple):
    """Weight of each hashed word stem, and one unit vector per topic."""

    rarity: np.ndarray
    centres: np.ndarray


def stem_counts(text: str | None) -> np.ndarray:
    """Counts of hashed word stems (the first bytes of each word), in ``FEATURES`` places."""
    data = np.frombuffer((text or "").encode().lower() + b" " * STEM_BYTES, np.uint8)
    blank = data <= 32
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    stems, open_ = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for place in range(STEM_BYTES):
        letters = data[starts + place]
        open_ &= letters > 32
        stems = stems * np.uint64(257) + letters * open_
    hashed = (stems * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURES.bit_length() + 1)
    return np.bincount(hashed.astype(np.int64), minlength=FEATURES)


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def pack_stems(text: str | None) -> bytes:
    """Places of a text's stems, then their counts, four bytes each."""
    counts = stem_counts(text)
    places = np.flatnonzero(counts)
    return np.concatenate([places, counts[places]]).astype("<u4").tobytes()


def stem_rows(packed: Sequence[bytes], rarity: np.ndarray) -> np.ndarray:
    """Vectors of weighted stems with length ``SCALE``, in whole numbers, so that their sums don't depend on order."""
    stems = [np.frombuffer(data, "<u4").reshape(2, -1) for data in packed]
    owners = np.repeat(np.arange(len(stems)), [found.shape[1] for found in stems])
    places, counts = np.concatenate(stems, axis=1)
    weights = np.log1p(counts) * rarity[places]
    norms = np.sqrt(np.bincount(owners, weights ** 2, len(stems)))
    rows = np.zeros((len(stems), FEATURES))
    rows[owners, places] = np.rint(weights * SCALE / np.where(norms > 0, norms, 1)[owners])
    return rows


def _totals(stems: DataFrame, add: Callable[[Sequence[bytes]], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``add`` over all rows; every task adds up its own rows first."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                total += add(batch["stems"][start:start + TEXTS]).astype(np.int64)
        places = np.flatnonzero(total)
        yield pd.DataFrame({"place": places, "n": total[places]})

    sums = np.zeros(size)
    for place, n in stems.mapInPandas(partial, "place int, n long").groupBy("place").agg(F.sum("n")).collect():
        sums[place] = n
    return sums


def _draw_centres(stems: DataFrame, rarity: np.ndarray, topics: int) -> np.ndarray:
    """Texts far from each other to start from, many alike for each.

    Each round draws several texts in proportion to their distance from those drawn
    before. Of these, one after the other is taken that stands for most texts far from
    the ones taken.
    """
    drawn, packed = np.zeros((0, FEATURES)), []
    for size in [1] + [CANDIDATES * topics] * DRAWS:
        known = drawn

        @F.pandas_udf("double")
        def distance(texts: pd.Series) -> pd.Series:
            parts = [stem_rows(texts[i:i + TEXTS], rarity) for i in range(0, len(texts), TEXTS)]
            return pd.Series([far for rows in parts for far in
                              rows.any(axis=1) - (rows @ known.T).max(axis=1, initial=0) / SCALE], dtype=float)

        draw = (F.shiftrightunsigned(F.xxhash64(F.lit(len(packed)), "stems"), 11) + 0.5) / float(1 << 53)
        packed += [row["stems"] for row in stems.withColumn("distance", distance("stems")).where("distance > 1e-6")
                   .orderBy(-F.log(draw) / F.col("distance"), "stems").limit(size).collect()]
        packed = list(dict.fromkeys(packed))
        drawn = _unit(stem_rows(packed, rarity)) if packed else drawn
    if not packed:
        return drawn
    texts = _totals(stems, lambda part: np.bincount((stem_rows(part, rarity) @ drawn.T).argmax(axis=1), minlength=len(drawn)),
                    len(drawn))
    taken = [int(texts.argmax())]
    while len(taken) < min(topics, len(drawn)):
        far = texts * (1 - (drawn @ drawn[taken].T).max(axis=1))
        far[taken] = -1
        taken.append(int(far.argmax()))
    return drawn[taken]


def fit_topics(stems: DataFrame, topics: int) -> TopicModel:
    """Group all texts by spherical k-means over their weighted ``stems``.

    Ends once a round hardly brings texts nearer to their centres, and logs if that takes
    over ``ROUNDS`` rounds. Only the centres and one sum per centre and stem reach the driver.
    """
    stems = stems.select("stems").where("length(stems) > 0")

    def present(packed: Sequence[bytes]) -> np.ndarray:
        places = [np.frombuffer(data, "<u4", len(data) // 8) for data in packed]
        return np.bincount(np.concatenate(places), minlength=FEATURES)

    rarity = np.log((1 + stems.count()) / (1 + _totals(stems, present, FEATURES)))
    centres, alike = _draw_centres(stems, rarity, topics), 0.0
    for _ in range(ROUNDS if len(centres) else 0):
        def sums(packed: Sequence[bytes]) -> np.ndarray:
            rows = stem_rows(packed, rarity)
            return (np.eye(len(centres))[(rows @ centres.T).argmax(axis=1)].T @ rows).ravel()

        found = _totals(stems, sums, centres.size).reshape(centres.shape)
        centres, before = np.where(found.any(axis=1, keepdims=True), _unit(found), centres), alike
        alike = float(np.linalg.norm(found, axis=1).sum())  # sum of all texts' likeness to their new centres
        if alike <= (1 + TOPIC_GAIN) * before:
            break
    else:
        if len(centres):
            LOG.warning("Topics still change after %s rounds", ROUNDS)
    return TopicModel(rarity, centres)


def nearest_topics(packed: Sequence[bytes], model: TopicModel) -> np.ndarray:
    """Topic of each text by its stems, ``NO_TOPIC`` without any."""
    topics = np.full(len(packed), NO_TOPIC)
    for start in range(0, len(packed) if len(model.centres) else 0, TEXTS):
        part = packed[start:start + TEXTS]
        near = (stem_rows(part, model.rarity) @ model.centres.T).argmax(axis=1)
        topics[start:start + TEXTS] = np.where([len(data) > 0 for data in part], near, NO_TOPIC)
    return topics


def read_stems(texts: pd.Series) -> pd.DataFrame:
    """Packed stems and number of words of each text."""
    packed = [pack_stems(text) for text in texts]
    words = [int(np.frombuffer(data, "<u4")[len(data) // 8:].sum()) for data in packed]
    return pd.DataFrame({"stems": packed, "n_tokens": words})


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares in proportion to the token counts raised to ``power``: 1 keeps them, 0 makes all equal."""
    sizes = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size")).where("size > 0")
    return sizes.select(dimension, (F.col("size") / sizes.agg(F.sum("size")).scalar()).alias("share"))


def nested_targets(cells: DataFrame, dimension: str, outer: str, outer_target: DataFrame, power: float) -> DataFrame:
    """Target shares tempered within each value of dimension ``outer``, so that both dimensions' targets can be met.

    Most topics have one language; tempered over all of them, they would contradict the languages' shares.
    """
    sizes = cells.groupBy(outer, dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size")).where("size > 0")
    inside = F.col("size") / F.sum("size").over(Window.partitionBy(outer))
    return (sizes.withColumn("inside", inside).join(_goals(cells, outer, outer_target), outer)
            .groupBy(dimension).agg(F.sum(F.col("inside") * F.col("goal")).alias("share")))


def _goals(cells: DataFrame, dimension: str, target: DataFrame) -> DataFrame:
    """Tokens that each value of a dimension should have; all together, as many as there are."""
    total = cells.agg(F.sum("tokens")).scalar()
    now = cells.groupBy(dimension).agg((F.sum("tokens") / total).alias("now"))
    goal = (now.join(target.select(dimension, "share"), dimension, "left")
            .select(dimension, F.coalesce("share", "now").alias("share")).where("share > 0"))
    return goal.select(dimension, (F.col("share") / goal.agg(F.sum("share")).scalar() * total).alias("goal"))


class Combinations(NamedTuple):
    """Combinations of all dimensions but the first, with the place of each one's value in ``goals``."""

    places: list[np.ndarray]
    goals: list[np.ndarray]

    def fit(self, sums: np.ndarray, factors: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Better ``factors`` to bring the tokens of every value from ``sums`` to its goal, and errors left."""
        factors = [*factors]

        def reached(dimension: int) -> np.ndarray:
            scaled = sums * self.scale(factors)
            found = np.bincount(self.places[dimension], scaled, len(self.goals[dimension]))
            return np.divide(found, self.goals[dimension], out=np.ones(len(found)), where=(self.goals[dimension] > 0) & (found > 0))

        for _ in range(SWEEPS):
            for dimension, goal in enumerate(self.goals):
                factors[dimension] = np.where(goal > 0, factors[dimension] / reached(dimension), 0)
        return factors, [np.abs(reached(dimension) - 1) for dimension in range(len(self.goals))]

    def scale(self, factors: list[np.ndarray]) -> np.ndarray:
        return np.prod([factor[place] for factor, place in zip(factors, self.places)] or [np.ones(1)], axis=0)


def _flat(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, combination and tokens of every cell."""
    return (np.repeat(np.arange(len(batch)), batch["codes"].map(len)), np.concatenate(batch["codes"].to_numpy()),
            np.concatenate(batch["tokens"].to_numpy()))


def _row_scales(batch: pd.DataFrame, scale: np.ndarray) -> np.ndarray:
    """What each row's cells, scaled by combination, must be multiplied with to reach the row's goal."""
    owners, codes, tokens = _flat(batch)
    found = np.bincount(owners, tokens * scale[codes], len(batch))
    return np.divide(batch["goal"].to_numpy(float), found, out=np.zeros(len(batch)), where=found > 0)


def _row_errors(batch: pd.DataFrame, before: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """How far rows scaled for the combinations' factors ``before`` are off their goal with the factors ``scale``."""
    old, new = _row_scales(batch, before), _row_scales(batch, scale)
    return np.abs(np.divide(old, new, out=np.ones(len(batch)), where=new > 0) - 1)


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Scale ``tokens`` of all cells until every dimension meets its targets.

    Each table in ``targets`` has a dimension's values and their ``share``;
    values without a target keep their present share, and shares are scaled to
    add up to 1. Returns the cells with their ``factor``, and for each dimension
    how far its value's sum is off its target (``off_`` and the dimension, as a
    share of the target). Ends when no sum is off by more than ``TOLERANCE``.
    Targets can contradict each other where combinations are missing, as when a
    topic has one language; then it ends once ``SWEEPS`` sweeps bring no such sum
    nearer by ``LEAST_GAIN``, and the largest errors left are logged.

    The first dimension may have any number of values, such as web hosts. All cells
    of a value are one row, whose scale follows from the factors of the other
    dimensions, so a sweep is one pass over these rows. The other dimensions must
    have few combinations (languages times topics): their factors are fitted in the driver.
    """
    first, *others = targets
    spark = cells.sparkSession
    path = f"{work_dir(spark)}/mixtures/{uuid.uuid4().hex}"
    cells.where("tokens > 0").write.parquet(f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")
    goals = {name: dict(_goals(cells, name, targets[name]).collect()) for name in others}
    combined = [tuple(row) for row in cells.select(*others).distinct().collect() if None not in row] if others else [()]
    places = [{value: place for place, value in enumerate(found)} for found in goals.values()]
    combinations = Combinations([np.array([place[row[i]] for row in combined], int) for i, place in enumerate(places)],
                                [np.array([*found.values()], float) for found in goals.values()])
    coded = cells.withColumn("code", F.lit(0))
    if others:
        types = ", ".join(f"{name} {cells.schema[name].dataType.simpleString()}" for name in others)
        codes = spark.createDataFrame([(*row, code) for code, row in enumerate(combined)], f"{types}, code int")
        coded = cells.join(codes, others)
    (coded.groupBy(first).agg(F.collect_list(F.struct("code", F.col("tokens").cast("double").alias("tokens"))).alias("cell"))
     .join(_goals(cells, first, targets[first]), first)
     .select(first, "goal", F.col("cell.code").alias("codes"), F.col("cell.tokens").alias("tokens")).write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")

    # Factors and errors left after each sweep, for all dimensions but the first.
    fits, gaining = [([np.ones(len(goal)) for goal in combinations.goals], [])] * 2, True
    while gaining:
        recent = [combinations.scale(factors) for factors, _ in fits[-SWEEPS - 2:]]

        def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in filter(len, batches):
                owners, codes, tokens = _flat(batch)
                off, earlier = _row_errors(batch, *recent[-2:]), _row_errors(batch, *recent[:2])
                sums = np.bincount(codes, tokens * _row_scales(batch, recent[-1])[owners], len(recent[-1]))
                yield pd.DataFrame({"code": np.arange(len(sums)), "sum": sums, "off": off.max(),
                                    "nearer": bool(((off > TOLERANCE) & (off < (1 - LEAST_GAIN) * earlier)).any())})

        found = (rows.mapInPandas(sweep, "code int, sum double, off double, nearer boolean").groupBy("code")
                 .agg(F.sum("sum"), F.max("off"), F.bool_or("nearer")).orderBy("code").collect())
        if not found:
            break
        started = len(fits) > SWEEPS + 2
        worst = max([found[0][2], *(error.max() for error in fits[-1][1])])
        nearer = found[0][3] or started and any(((now > TOLERANCE) & (now < (1 - LEAST_GAIN) * then)).any()
                                                for now, then in zip(fits[-1][1], fits[-1 - SWEEPS][1]))
        gaining = len(fits) == 2 or worst > TOLERANCE and (nearer or not started)
        if gaining:
            fits.append(combinations.fit(np.array([row[1] for row in found]), fits[-1][0]))

    before, last = (combinations.scale(factors) for factors, _ in fits[-2:])
    errors = fits[-1][1]

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            owners, codes, tokens = _flat(batch)
            yield pd.DataFrame({first: batch[first].to_numpy()[owners], "code": codes,
                                "factor": _row_scales(batch, before)[owners] * last[codes],
                                f"off_{first}": _row_errors(batch, before, last)[owners]})

    kind = cells.schema[first].dataType.simpleString()
    factors = rows.mapInPandas(finish, f"{first} {kind}, code int, factor double, off_{first} double")
    offs = [error[place].tolist() for error, place in zip(errors, combinations.places)]
    left = spark.createDataFrame([(code, *(off[code] for off in offs)) for code in range(len(combined) if offs else 0)],
                                 ", ".join(["code int", *(f"off_{name} double" for name in others)]))
    raked = coded.join(factors, [first, "code"]).join(left, "code", "left").drop("code")
    raked.write.parquet(f"{path}/raked")
    raked = spark.read.parquet(f"{path}/raked")
    worst = {name: raked.agg(F.max(f"off_{name}")).first()[0] for name in targets}
    if max(filter(None, worst.values()), default=0) > TOLERANCE:
        LOG.warning("Targets contradict each other; largest errors left: %s", worst)
    return raked


def sample_mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None, power: float = 0.7,
                   rate: float = 1.0, topics: int = 8, most_copies: float = MOST_COPIES, keep_text: bool = True) -> DataFrame:
    """Sampling decision for every document, so that the sample meets the target shares.

    ``targets`` has shares for ``source``, ``lang`` or ``topic``; a dimension
    without them gets tempered ones (topics within their languages). Topics are learned from all
    whole texts. A document's ``probability`` is
    ``rate`` times its cell's factor, at most 1. What exceeds 1 goes into
    ``weight``, so that weighted token counts of the sample meet the targets.
    No weight exceeds ``most_copies``; how far targets are missed for it is logged.

    Returns all columns with ``topic``, ``n_tokens``, ``probability``,
    ``weight`` and ``sampled``; ``text`` only if ``keep_text``. The draw depends on ``doc_id`` and source only,
    so reruns agree and repeated rows stay together. Null sources and languages
    form cells of their own. Texts without words count no tokens and are
    sampled at ``rate``. Columns with the new names are replaced.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark)}/mixtures/{uuid.uuid4().hex}"
    names = [f"cell_{name}" for name in DIMENSIONS]
    kept = docs.drop("topic", "n_tokens", "probability", "weight", "sampled", *([] if keep_text else ["text"])).columns
    # Texts are read once. The documents are stored with their stems, since every round of learning topics reads those.
    count = F.pandas_udf(read_stems, "stems binary, n_tokens long")
    (docs.select(F.struct(*(docs[f"`{name}`"] for name in kept)).alias("doc"),
                 *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(f"cell_{name}") for name in DIMENSIONS[:2]),
                 _draw().alias("draw"), count("text").alias("read"))
     .select("doc", *names[:2], "draw", "read.*").write.option("compression", "zstd").parquet(f"{path}/stems"))
    stored = spark.read.parquet(f"{path}/stems")
    model = fit_topics(stored, topics)

    @F.pandas_udf("int")
    def nearest(packed: pd.Series) -> pd.Series:
        return pd.Series(nearest_topics(packed, model))

    read = stored.withColumn("cell_topic", nearest("stems").cast("string"))
    read.groupBy(names).agg(F.sum("n_tokens").alias("tokens")).write.parquet(f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells")
    given = {f"cell_{name}": target.withColumn(name, F.col(name).cast("string")).withColumnRenamed(name, f"cell_{name}")
             for name, target in (targets or {}).items()}
    source, lang, topic = names
    goals = {name: given[name] if name in given else tempered_targets(cells, name, power) for name in (source, lang)}
    goals[topic] = given[topic] if topic in given else nested_targets(cells, topic, lang, goals[lang], power)
    raked = rake(cells, goals)
    _log_shortfall(raked, names, most_copies / rate)
    factor = F.coalesce("factor", F.lit(1.0)) * rate
    return (read.join(raked.select(*names, "factor"), names, "left").select(
        "doc.*", F.col("cell_topic").cast("int").alias("topic"), "n_tokens", F.least(F.lit(1.0), factor).alias("probability"),
        F.least(F.lit(float(most_copies)), F.greatest(F.lit(1.0), factor)).alias("weight"),
        (F.col("draw") < F.least(F.lit(1.0), factor)).alias("sampled")))


def _log_shortfall(raked: DataFrame, names: Sequence[str], most: float) -> None:
    """Log how far values of each dimension fall short because no factor may exceed ``most``."""
    if raked.where(F.col("factor") > most).isEmpty():
        return
    missing = F.sum(F.col("tokens") * F.greatest(F.lit(0.0), F.col("factor") - most)) / F.sum(F.col("tokens") * F.col("factor"))
    short = {name: raked.groupBy(name).agg(missing.alias("short")).agg(F.max("short")).first()[0] for name in names}
    LOG.warning("Documents would have to repeat too often; largest shares of a target missed: %s", short)


def _draw() -> Column:
    """Number from 0 to 1 for each document, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "source"), 11) / float(1 << 53)


def repeat_by_weight(mixed: DataFrame) -> DataFrame:
    """The sampled documents, each as often as its ``weight`` says, so that plain token counts meet the targets.

    The fraction of a weight is the probability of one more copy.
    """
    copies = F.floor("weight") + (_draw() < F.col("weight") % 1).cast("int")
    return mixed.where("sampled").withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).drop("copy")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling decisions for the whole ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    return sample_mixture(docs, keep_text=False)
