"""Tell documents fit for training from junk and abuse, with a weak-label model.

Several labellers look at each document and vote for clean, junk or abusive, or don't
vote: simple statistics, a word list, and people where a document has been labelled.
Their votes overlap and contradict each other. Expectation-maximisation over the vote
patterns of all documents estimates how often each labeller is right, and from that the
probability of each class given a pattern. These probabilities are the labels on which
two linear scorers over hashed features are trained, one for junk and one for abuse.
The scorers then judge every document, whether anybody voted on it or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.functions.hashing import mix64
from glassbox.llm.documents import without_keys
from glassbox.llm.vectors import typed
from glassbox.llm.words import Words, packed_lists, text_blocks
from glassbox.session import fresh_dir, ship_package

CLEAN, JUNK, ABUSIVE = 0, 1, 2
CLASSES = 3
NO_VOTE = 3
SYMBOLS = b"#$%&*@!|<>{}[]=~^_\\"
# Common English insults.
INSULTS = ("clown", "disgusting", "dumb", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
# Share of a document's words from which a statistic votes junk, and below which it votes clean.
LIMITS = {"words like the one before": (0.1, 0.04), "sequences seen before": (0.3, 0.1), "symbols": (0.3, 0.1), "capital letters": (0.4, 0.2)}
LEAST_WORDS = 10
FEATURE_BITS = 18
# The upper half is for features that tell how often a stem occurs.
FEATURES = 2 << FEATURE_BITS
# Bytes of a word that count as its stem. Whether a stem of the first length occurs is a feature.
STEM_BYTES = (4, 3, 6)
# For stems of every length, features tell whether they occur at least this many times.
STEM_TIMES = (2, 3, 5, 8, 12)
EPOCHS = 20
PEOPLE_RIGHT = 0.99
TRAIN_ROWS = 10_000
# Probability from which a document that no person has labelled is an example of junk or abuse.
SURE = 0.9
# Labellers that must have voted for it besides; only one knows abuse.
LEAST_AGREED = {JUNK: 2, ABUSIVE: 1}
# Clean documents score far lower than this.
REJECT_FROM = 0.3


def judge_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """``doc_id``, ``id_key``, ``text_key``, ``junk``, ``abusive`` (probabilities) and ``kept`` for each row.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` (0 is junk) and
    ``toxic`` (1 is abusive), for some documents. Of a document labelled more than once the worst
    label counts; a null is no vote. Votes are counted over all documents. The scorers are trained
    on up to ``train_rows`` labelled documents, chosen by a hash of their id, and on up to as
    many examples of junk and of abuse again that only the other labellers found. Without any
    labelled documents all are kept. A document is kept if neither probability is over ``REJECT_FROM``. Null and
    empty texts have no features and get the scorers' base rates.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"))
    people = (F.when(F.min("quality") == 0, JUNK).when(F.max("toxic") == 1, ABUSIVE)
              .when(F.min("quality").isNotNull() | F.max("toxic").isNotNull(), CLEAN).otherwise(NO_VOTE))
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(people.cast("int").alias("people"))

    folder = fresh_dir(spark, "quality")
    docs.mapInArrow(_voted, f"{typed(docs, 'doc_id')}, votes int").join(labels, "doc_id", "left").withColumn("people", F.coalesce("people", F.lit(NO_VOTE))).write.parquet(f"{folder}/votes")
    voted = spark.read.parquet(f"{folder}/votes")
    patterns = voted.groupBy("votes", "people").count().collect()
    votes = _vote_rows([(r["votes"], r["people"]) for r in patterns])
    model = LabelModel(votes, np.array([r["count"] for r in patterns]))

    _training_rows(voted, train_rows, votes, [r["votes"] for r in patterns], model.posterior(votes)).write.parquet(f"{folder}/chosen")
    sample = (docs.join(F.broadcast(spark.read.parquet(f"{folder}/chosen")), "doc_id").select("doc_id", "people", "text")
              .mapInArrow(_described, f"{typed(docs, 'doc_id')}, people int, votes int, features binary").dropDuplicates(["doc_id"]).toArrow())
    features = [np.frombuffer(f, np.int32) for f in sample["features"].to_pylist()]
    posterior = model.posterior(_vote_rows(list(zip(sample["votes"].to_pylist(), sample["people"].to_pylist(), strict=True))))
    order = np.argsort(sample["doc_id"].to_numpy())
    features, posterior = [features[k] for k in order], posterior[order]
    # What tells abuse apart is how often a stem occurs. Junk is found better without the counts.
    once = [f[f < 1 << FEATURE_BITS] for f in features]
    scorers = spark.sparkContext.broadcast([trained(once, posterior[:, JUNK]), trained(features, posterior[:, ABUSIVE])])
    return (docs.mapInArrow(lambda batches: _scored(batches, scorers), "doc_id long, id_key long, text_key long, junk double, abusive double")
            .withColumn("kept", (F.col("junk") <= REJECT_FROM) & (F.col("abusive") <= REJECT_FROM)))


def _training_rows(voted: DataFrame, train_rows: int, votes: np.ndarray, packed: list[int], posterior: np.ndarray) -> DataFrame:
    """Documents to train on: labelled ones, and of junk and abuse as many again that only the other labellers are sure of."""
    labelled = voted.where(F.col("people") != NO_VOTE).select("doc_id", "people").distinct()
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    counts = dict(chosen.groupBy("people").count().collect())
    for kind, agreed in LEAST_AGREED.items():
        sure = (votes[:, -1] == NO_VOTE) & (posterior[:, kind] >= SURE) & ((votes == kind).sum(axis=1) >= agreed)
        sure = [packed[k] for k in np.flatnonzero(sure)]
        if sure and kind in counts:
            found = voted.where((F.col("people") == NO_VOTE) & F.col("votes").isin(sure) & F.col("doc_id").isNotNull()).select("doc_id", "people").distinct()
            chosen = chosen.union(found.orderBy(F.xxhash64("doc_id"), "doc_id").limit(counts[kind]))
    return chosen


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps."""
    return without_keys(docs, judge_quality(docs, labels).where("not kept"))


class LabelModel:
    """Estimates, from vote patterns and their counts, what each labeller votes on each class.

    The last labeller is people. How often they are right is given, not estimated, which keeps
    the classes what people mean by them.
    """

    def __init__(self, votes: np.ndarray, counts: np.ndarray, rounds: int = 50):
        # To begin with, a pattern belongs to the classes that got votes, and clean ones weigh least.
        belief = np.stack([(votes == c).sum(axis=1) * (1, 10, 1000)[c] + 0.01 for c in range(CLASSES)], axis=1) if len(votes) else np.empty((0, CLASSES))
        belief /= belief.sum(axis=1, keepdims=True)
        for _ in range(rounds):
            weight = belief * counts[:, None]
            self.share = (weight.sum(axis=0) + 1) / (weight.sum() + CLASSES)
            seen = np.stack([(votes == v).T @ weight for v in range(CLASSES + 1)], axis=2) + 0.1
            #: By labeller, class and vote. A rule that finds nothing tells something too.
            self.rates = seen / seen.sum(axis=2, keepdims=True)
            # Which documents people look at says nothing about their class.
            self.rates[-1] = 1
            belief = self.posterior(votes)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of each class for each row of votes. Where people voted, only their vote counts."""
        if not len(votes):
            return np.empty((0, CLASSES))
        score = np.log(self.share) + sum(np.log(self.rates[k][:, votes[:, k]]).T for k in range(votes.shape[1]))
        score = np.exp(score - score.max(axis=1, keepdims=True))
        people = np.where(votes[:, -1:] == np.arange(CLASSES), PEOPLE_RIGHT, (1 - PEOPLE_RIGHT) / (CLASSES - 1))
        return np.where(votes[:, -1:] == NO_VOTE, score / score.sum(axis=1, keepdims=True), people)


def trained(features: list[np.ndarray], target: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer of feature sets, for targets between 0 and 1.

    A feature counts by how much more often it occurs on one side than on the other, which
    lets rare but telling features learn as fast as frequent ones.
    """
    if not len(features):
        return np.zeros(FEATURES, np.float32), -np.inf
    joined = np.concatenate(features)
    seen = np.bincount(joined, minlength=FEATURES)
    on = np.bincount(joined, np.repeat(target, [len(f) for f in features]), minlength=FEATURES)
    base = np.clip(target.mean(), 1e-4, 1 - 1e-4)
    scale = np.abs(np.log((on + base) / base) - np.log((seen - on + 1 - base) / (1 - base)))
    weight, squares, bias = np.zeros(FEATURES), np.full(FEATURES, 0.01), np.log(base / (1 - base))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(features)):
            own = features[k]
            scaled = scale[own]
            miss = 1 / (1 + np.exp(-np.clip(weight[own] @ scaled + bias, -30, 30))) - target[k]
            slope = miss * scaled
            squares[own] += slope * slope
            weight[own] -= 0.1 * slope / np.sqrt(squares[own])
            bias -= 0.01 * miss
    return (weight * scale).astype(np.float32), float(bias)


def _vote_rows(votes: list[tuple[int, int]]) -> np.ndarray:
    """One row of votes for each pair of packed votes and people's vote."""
    return np.array([[*(packed >> 2 * k & 3 for k in range(len(LIMITS) + 1)), people] for packed, people in votes], np.int64).reshape(-1, len(LIMITS) + 2)


def _statistics(text: pa.Array, words: Words) -> np.ndarray:
    """The statistics of ``LIMITS``, one row for each document."""
    n, hashes, document = len(text), words.hashes, words.document
    before = np.flatnonzero((hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1]))
    sequences, inside = words.sequences(5)
    owner = document[:len(sequences)][inside]
    keys = sequences[inside] ^ mix64(owner.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = owner[order[1:][keys[order[1:]] == keys[order[:-1]]]]
    total = np.maximum(words.counts, 1)
    _, edges, data = text.buffers()
    edges = np.frombuffer(edges, np.int32, n + 1, 4 * text.offset)
    data = np.frombuffer(data, np.uint8, edges[-1] - edges[0], edges[0]) if data else np.empty(0, np.uint8)

    def count(letters: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(letters)] = True
        return np.diff(np.append(0, np.cumsum(table[data]))[edges - edges[0]])

    capitals, small = count(bytes(range(65, 91))), count(bytes(range(97, 123)))
    return np.stack([np.bincount(document[before], minlength=n) / total, np.bincount(again, minlength=n) / total,
                     count(SYMBOLS) / total, capitals / np.maximum(capitals + small, 1)], axis=1)


def _insults(text: pa.Array) -> np.ndarray:
    listed = Words(pa.array([word + sign for word in INSULTS for sign in ("", ".", ",")]), letters=99).hashes
    words = Words(text, letters=99)
    return np.bincount(words.document[np.isin(words.hashes, listed)], minlength=len(text)) > 0


def _votes(text: pa.Array, words: Words, statistics: np.ndarray) -> np.ndarray:
    """The votes of all labellers but people, two bits each."""
    votes = np.zeros(len(text), np.int32)
    for k, (junk, clean) in enumerate(LIMITS.values()):
        share = statistics[:, k]
        vote = np.where(words.counts < LEAST_WORDS, NO_VOTE, np.where(share > junk, JUNK, np.where(share < clean, CLEAN, NO_VOTE)))
        votes |= vote.astype(np.int32) << 2 * k
    # The list is English and short, so a text without its words may well be abusive.
    return votes | np.where(_insults(text), ABUSIVE, NO_VOTE).astype(np.int32) << 2 * len(LIMITS)


def _features(text: pa.Array, words: Words, statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word stems, how often they occur, and rounded statistics of each document, each feature once, and where each document's begin."""
    shift, mask, keys = np.uint64(64 - FEATURE_BITS), (1 << FEATURE_BITS) - 1, []
    for letters in STEM_BYTES:
        stems = Words(text, letters=letters)
        seen, times = np.unique(stems.document << FEATURE_BITS | (stems.hashes >> shift).astype(np.int64), return_counts=True)
        owner, stem = seen >> FEATURE_BITS << FEATURE_BITS + 1, seen & mask
        if letters == STEM_BYTES[0]:
            keys.append(owner | stem)
        for least in STEM_TIMES:
            often = times >= least
            hashed = mix64((stem[often] | least << FEATURE_BITS | letters << FEATURE_BITS + 6).astype(np.uint64)) >> shift
            keys.append(owner[often] | 1 << FEATURE_BITS | hashed.astype(np.int64))
    with_words = np.flatnonzero(words.counts)
    for k in range(statistics.shape[1]):
        rounded = np.minimum(20 * statistics[with_words, k], 20).astype(np.uint64) + np.uint64(100 * (k + 1))
        keys.append(with_words << FEATURE_BITS + 1 | (mix64(rounded) >> shift).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return (keys & FEATURES - 1).astype(np.int32), np.searchsorted(keys, np.arange(len(text)) << FEATURE_BITS + 1)


def _blocks(batches) -> Iterator[tuple[pa.RecordBatch, pa.Array, Words, np.ndarray]]:
    for block in text_blocks(batches):
        text = block.column("text").fill_null("")
        words = Words(text)
        yield block, text, words, _statistics(text, words)


def _voted(batches) -> Iterator[pa.RecordBatch]:
    for block, *seen in _blocks(batches):
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(_votes(*seen))], names=["doc_id", "votes"])


def _described(batches) -> Iterator[pa.RecordBatch]:
    for block, *seen in _blocks(batches):
        features = packed_lists(*_features(*seen))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("people"), pa.array(_votes(*seen)), features], names=["doc_id", "people", "votes", "features"])


def _scored(batches, scorers) -> Iterator[pa.RecordBatch]:
    for block, *seen in _blocks(batches):
        features, starts = _features(*seen)
        edges = np.append(starts, len(features))
        chances = []
        for weights, bias in scorers.value:
            sums = np.append(0, np.cumsum(weights[features], dtype=np.float64))
            chances.append(1 / (1 + np.exp(-np.clip(np.diff(sums[edges]) + bias, -30, 30))))
        yield pa.RecordBatch.from_arrays([*(block.column(c) for c in ("doc_id", "id_key", "text_key")), *map(pa.array, chances)],
                                         names=["doc_id", "id_key", "text_key", "junk", "abusive"])
