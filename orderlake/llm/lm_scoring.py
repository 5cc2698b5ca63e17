"""Document log-likelihood scoring with a recurrent language model trained on the corpus.

The network predicts the most frequent words. All others map to one out-of-vocabulary (OOV) token,
whose probability is distributed according to their exact counts. The word count table grows with
the corpus, so only its head (the frequent words) is sent to tasks, and its long tail is joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.gru import EOS_ID, Architecture, Network
from orderlake.llm.texts import (
    Parts,
    byte_sizes,
    flat_bytes,
    offsets,
    iter_text_batches,
)
from orderlake.operators.joins import salted_join
from orderlake.sources.parquet import read_table
from orderlake.sources.scratch import materialize, create_scratch_folder

_OOV_ID = EOS_ID + 1
_FIRST_WORD_ID = _OOV_ID + 1

_MAX_HEAD_WORD_BYTES = 64
_SLICE_BYTES = 4 * 1024**2

# Weight deltas are summed as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 2.0**40

_ENCODED_SCHEMA = (
    "doc_id long, trains boolean, n_tokens long, ids binary, head_log double, "
    "n_other long, other_log double, tail array<string>"
)


@dataclass(frozen=True)
class ScoringConfig:
    """Settings for network size, head vocabulary size and per-task training workload."""

    hidden: int = 16
    vocabulary: int = 8192
    classes: int = 64
    head_words: int = 1 << 18
    shard_tokens: int = 2_000_000
    rate: float = 0.02
    epochs: int = 1

    def __post_init__(self):
        if not _FIRST_WORD_ID <= self.vocabulary <= 1 << 16:
            raise ValueError(
                f"the vocabulary must have 2 to 65536 tokens, not {self.vocabulary}"
            )
        if self.epochs < 1:
            raise ValueError(f"training needs at least one epoch, not {self.epochs}")


@dataclass(frozen=True)
class _HeadVocabulary:
    """The most frequent `words` and their `counts`; the network predicts the first `modelled`."""

    words: pa.Array
    counts: np.ndarray
    modelled: int
    documents: int
    tokens: int
    distinct: int

    @property
    def token_counts(self) -> np.ndarray:
        """The frequency of each network token id in the training documents."""
        vocab_counts = self.counts[: self.modelled]
        return np.concatenate(
            (
                [self.documents, self.tokens - self.documents - vocab_counts.sum()],
                vocab_counts,
            )
        )

    @property
    def other_mass(self) -> int:
        """The total add-one smoothed count of all OOV words, including one unseen word."""
        num_oov_words = self.distinct - bool(self.documents) - self.modelled
        return int(self.token_counts[_OOV_ID]) + num_oov_words + 1


def score_documents(
    docs: DataFrame,
    trains: Column | None = None,
    settings: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Train on every token of the rows where `trains` is true (default: all), and score all rows.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS)
    token. Returns for each row:

    - `doc_id`, `trains`, `n_tokens`, and `n_known`, the number of its tokens seen in training.
    - `train_tokens`: N, the number of training tokens.
    - `base_score`: the sum of log10((c + 1) / (N + V + 1)), for counts c and V distinct tokens.
    - `score`: the log10 probability of the same tokens under the recurrent model.

    Null or empty text has only the EOS token. A null `trains` is treated as false. Duplicate rows
    are each trained on and scored. Without training rows, every word is unknown and `base_score` is
    0. Empty input produces empty output, and other columns are not read. Training is independent of
    the input partitioning.
    """
    is_training = F.lit(True) if trains is None else F.coalesce(trains, F.lit(False))
    texts = docs.select(
        F.col("doc_id").cast("long"), is_training.alias("trains"), "text"
    )
    train_texts = texts.where("trains").select("text")
    partial_counts = train_texts.mapInArrow(_count_words, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    head = _build_head_vocabulary(counts, train_texts.count(), settings)

    num_shards = max(math.ceil(head.tokens / settings.shard_tokens), 1)
    encoded = _store_by_round(
        texts.mapInArrow(partial(_encode, head=head), _ENCODED_SCHEMA), num_shards
    )
    network = _train(encoded, head, num_shards, settings)
    return _compute_scores(encoded, counts, head, network)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_batches(batch["text"], 4 * _SLICE_BYTES):
            value_counts = (
                pc.ascii_split_whitespace(pc.ascii_lower(texts))
                .flatten()
                .value_counts()
            )
            words = value_counts.field("values").cast(pa.string())
            counts = pa.record_batch(
                {"word": words, "count": value_counts.field("counts")}
            )
            yield counts.filter(pc.not_equal(words, ""))


def _build_head_vocabulary(
    counts: DataFrame, num_docs: int, settings: ScoringConfig
) -> _HeadVocabulary:
    """Select at most `head_words` frequent words, using a count histogram to find the cutoff."""
    is_short = F.octet_length("word") <= _MAX_HEAD_WORD_BYTES
    bucket = F.when(is_short, F.floor(16 * F.log2("count"))).otherwise(-1)
    histogram = counts.groupBy(bucket).agg(F.count("*"), F.sum("count")).collect()
    min_bucket, num_words, num_tokens = 16 * 64, 0, 0
    for bucket_id, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
        num_words = num_words + bucket_words
        num_tokens = num_tokens + bucket_tokens
        if bucket_id >= 0 and num_words <= settings.head_words:
            min_bucket = bucket_id
    table = counts.where(bucket >= min_bucket).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    head_counts = table["count"].to_numpy()
    # Treat words seen only once as OOV so that the network learns the rate of unseen words.
    num_modeled = min(
        settings.vocabulary - _FIRST_WORD_ID, int(np.sum(head_counts > 1))
    )
    return _HeadVocabulary(
        table["word"].combine_chunks(),
        head_counts,
        num_modeled,
        num_docs,
        num_tokens + num_docs,
        num_words + bool(num_docs),
    )


def _encode(
    batches: Iterator[pa.RecordBatch], head: _HeadVocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode each document as token ids, sums of log10(c + 1) over head words, and `tail` words."""
    log_counts = np.append(np.log10(head.counts + 1.0), 0.0)
    for batch in batches:
        row_offset = 0
        for texts in iter_text_batches(batch["text"], _SLICE_BYTES):
            words = Parts.words(pc.ascii_lower(texts))
            rank = (
                pc.index_in(words.distinct, head.words)
                .fill_null(len(head.words))
                .to_numpy()
            )
            is_oov = rank >= head.modelled
            in_tail = rank == len(head.words)
            word_to_token = np.where(is_oov, _OOV_ID, rank + _FIRST_WORD_ID).astype(
                "<u2"
            )
            ids = np.insert(word_to_token[words.ids], np.cumsum(words.counts), EOS_ID)
            buffers = [
                None,
                pa.py_buffer(2 * offsets(words.counts + 1)),
                pa.py_buffer(ids),
            ]
            packed = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)
            tail_indices = np.flatnonzero(in_tail[words.ids])
            tail_words = words.distinct.take(words.ids[tail_indices]).cast(pa.string())
            tail_offsets = np.searchsorted(tail_indices, offsets(words.counts))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(texts)),
                    "trains": batch["trains"].slice(row_offset, len(texts)),
                    "n_tokens": words.counts + 1,
                    "ids": packed.cast(pa.binary()),
                    "head_log": words.total(log_counts[rank])
                    + math.log10(head.documents + 1),
                    "n_other": words.total(is_oov.astype(np.int64)),
                    "other_log": words.total(log_counts[rank] * is_oov),
                    "tail": pa.ListArray.from_arrays(tail_offsets, tail_words),
                }
            )
            row_offset += len(texts)


def _plan_training_rounds(num_shards: int) -> list[range]:
    """Group shards into rounds of parallel training, starting with one and growing 8x per round."""
    rounds = [range(1)]
    while rounds[-1].stop < num_shards:
        rounds.append(
            range(
                rounds[-1].stop, min(rounds[-1].stop + 8 * len(rounds[-1]), num_shards)
            )
        )
    return rounds


def _store_by_round(encoded: DataFrame, num_shards: int) -> DataFrame:
    """Assign row ids and write partitioned by round, so each round reads only its own documents."""
    shard = F.pmod(F.xxhash64("doc_id", "ids"), num_shards).cast("int")
    round_expr = F.when(~F.col("trains"), -1)
    for round_id, shard_ids in enumerate(_plan_training_rounds(num_shards)):
        round_expr = round_expr.when(F.col("shard") < shard_ids.stop, round_id)
    sharded = encoded.withColumns(
        {"shard": shard, "number": F.monotonically_increasing_id()}
    )
    sharded = sharded.withColumn("wave", round_expr)
    path = f"{create_scratch_folder(encoded.sparkSession)}/encoded"
    sharded.write.partitionBy("wave").parquet(path)
    return read_table(encoded.sparkSession, path, sharded.schema)


def _train(
    encoded: DataFrame, head: _HeadVocabulary, num_shards: int, settings: ScoringConfig
) -> Network:
    """Train on all training tokens in rounds, with a round's tasks starting from the same weights.

    Each task trains on one shard for `epochs` epochs, regardless of corpus size. Spark then
    averages the weight deltas, weighted by token count.
    """
    architecture = Architecture.for_counts(
        head.token_counts, settings.hidden, settings.classes
    )
    network = Network.initial(architecture, head.token_counts)
    schedule = {"rate": settings.rate, "epochs": settings.epochs}
    for round_id, shard_ids in enumerate(_plan_training_rounds(num_shards)):
        round_docs = encoded.where(F.col("wave") == round_id).select(
            "shard", "doc_id", "ids"
        )
        partitioned = round_docs.repartitionById(
            len(shard_ids), F.col("shard") - shard_ids.start
        )
        ordered = partitioned.sortWithinPartitions(F.xxhash64("ids", "doc_id")).select(
            "ids"
        )
        train_fn = partial(
            _train_shard,
            architecture=architecture,
            weights=network.flat,
            schedule=schedule | {"updates": 200 if round_id else 600},
            scale=_FIXED_POINT_SCALE / (len(shard_ids) * settings.shard_tokens),
        )
        deltas = ordered.mapInArrow(train_fn, "weight long, change long")
        summed_deltas = (
            deltas.groupBy("weight").agg(F.sum("change").alias("change")).toArrow()
        )
        if len(summed_deltas):
            sums = summed_deltas.sort_by("weight")["change"].to_numpy()
            network.flat += sums[:-1] / sums[-1]
    return network


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    architecture: Architecture,
    weights: np.ndarray,
    schedule: dict,
    scale: float,
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the weight deltas multiplied by its scaled token count.

    The last entry is the scaled token count itself, used to normalize the weighted average.
    """
    streams = [flat_bytes(batch["ids"]).view("<u2") for batch in batches]
    if streams:
        ids = np.concatenate(streams)
        network = Network(architecture, weights)
        network.train(ids, **schedule)
        deltas = np.append((network.flat - weights).astype(np.float64), 1.0) * (
            len(ids) * scale
        )
        rounded = np.rint(deltas).astype(np.int64)
        yield pa.record_batch({"weight": np.arange(len(deltas)), "change": rounded})


def _compute_scores(
    encoded: DataFrame, counts: DataFrame, head: _HeadVocabulary, network: Network
) -> DataFrame:
    architecture = network.architecture
    weights = network.flat

    def log10_likelihood(ids: pa.Array) -> pa.Array:
        stream = flat_bytes(ids).view("<u2")
        lengths = byte_sizes(ids) // 2
        ln_likelihoods = Network(architecture, weights).log_likelihoods(stream, lengths)
        return pa.array(ln_likelihoods / math.log(10))

    tail_words = encoded.select("number", F.explode("tail").alias("word"))
    matches_by_doc = salted_join(tail_words, counts, "word").groupBy("number")
    tail_stats = matches_by_doc.agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("log")
    )
    scored = encoded.withColumns(
        {
            "recurrent": F.arrow_udf(log10_likelihood, "double")("ids"),
            "n_tail": F.size("tail"),
        }
    )
    num_tail_known = F.coalesce("known", F.lit(0))
    tail_log_sum = F.coalesce("log", F.lit(0.0))
    num_unknown = F.col("n_tail") - num_tail_known + int(not head.documents)
    log_normalizer = math.log10(head.tokens + head.distinct + 1)
    oov_log_prob = (
        F.col("other_log")
        + tail_log_sum
        - F.col("n_other") * math.log10(head.other_mass)
    )
    return scored.join(tail_stats, "number", "left").select(
        "doc_id",
        "trains",
        "n_tokens",
        (F.col("n_tokens") - num_unknown).alias("n_known"),
        F.lit(head.tokens).cast("long").alias("train_tokens"),
        (F.col("head_log") + tail_log_sum - F.col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        (F.col("recurrent") + oov_log_prob).alias("score"),
    )
