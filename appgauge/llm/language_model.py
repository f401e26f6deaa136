"""Hierarchical Pitman-Yor language model (Teh, 2006): full-corpus training and perplexity scoring.

The model uses the Chinese restaurant franchise representation. Each context word has a restaurant whose customers
are the tokens that follow it. Each table adds one customer to a shared parent with a uniform base distribution.

Table counts are sampled by blocked Gibbs sweeps. Two auxiliary variables make all bigrams conditionally independent:
a gamma-distributed new-table weight per context, and the parent distribution. Bigrams and words can therefore be
hash-partitioned regardless of context frequency, and each sweep is one round trip between the bigram shards and
the word shards. Singleton bigrams always have one table and are not resampled.
Counts and sampler state stay in the shared directory, bucketed by shard, and only aggregates leave the executors.

Words are identified by 64-bit hashes. Bigrams are grouped by both hashes and looked up within a shard by a 40-bit
fingerprint.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appgauge.llm.arrays import (
    counts_to_offsets,
    mix64,
    unique_with_inverse,
    run_starts,
    run_sums,
    stable_argsort,
)
from appgauge.llm.corpus import text_bytes
from appgauge.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardPlacement,
    Inbox,
    Message,
    Topic,
    deliver,
    for_each_shard,
    report_metrics,
)
from appgauge.llm.seating import LEAST_DISCOUNT, MOST_DISCOUNT, sample_tables
from appgauge.llm.tasks import (
    map_batches,
    rebatch_by_size,
    quoted,
    short_lived_shuffles,
)
from appgauge.llm.words import Words
from appgauge.workspace import materialize, materialize_with_count, release

# Task memory is roughly 20 times the size of the shard's text.
LEAST_SHARD_BYTES = 8 << 20
MOST_SHARD_BYTES = 32 << 20
UNIGRAM_SMOOTHING = 0.1
CONVERGENCE_TOLERANCE = 0.005
# End-of-text token, also used as the context of a text's first token.
_END_TOKEN = 0
_FINGERPRINT_BITS = 40
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Context, word and count.
_COUNTS = Topic("counts", 3, recur=True)
# Non-singleton bigrams: context, word, customer count, and table count summed over samples.
_DISHES = Topic("dishes", 4, recur=True)
# Word, count, and the number of singleton bigrams that start and that end with it.
# Tallies also flag whether the word occurs in a non-singleton bigram.
_TALLIES = Topic("tallies", 5)
_VOCABULARY = Topic("vocabulary", 4)
# Table counts of non-singleton bigrams, summed by context and by word. The response holds both auxiliary variables.
_TABLES = Topic("tables", 2)
_DRAWS = Topic("draws", 1)
# Vocabulary index of the word for each `_TABLES` record. Constant across sweeps.
_WORD_INDICES = Topic("places", 1)
# In vocabulary order: each word's table count as a context, and its customer and table counts in the parent.
_SAMPLE = Topic("sample", 3)
# Key, customer count, and table count summed over samples.
_PAIRS = Topic("pairs", 3)
_KEYS = Topic("keys", 1)
_BLOCK = Topic("block", 0)


@dataclass(frozen=True)
class Franchise:
    """Model hyperparameters and summary statistics, whose size is independent of the corpus.

    `parents` holds the parent restaurant's total customer and table counts for each retained sample. Samples are
    retained from the final sweeps, and `sweeps` is the total number run.
    """

    shards: int
    tokens: int
    distinct_tokens: int
    discount: float
    parent_discount: float
    strength: float
    parents: tuple[tuple[int, int], ...] = ()
    sweeps: int = 0

    @property
    def words(self) -> Topic:
        """The topic for word records: the word, its count and its per-sample statistics."""
        return Topic("words", 2 + _SAMPLE.fields * len(self.parents))


@dataclass(frozen=True)
class PitmanYorModel:
    """A trained model: summary statistics, word and bigram records (`parcels`), and shard placement (`homes`)."""

    franchise: Franchise
    parcels: DataFrame
    homes: ShardPlacement


def train_language_model(
    docs: DataFrame,
    burn_in: int = 1,
    samples: int = 3,
    strength: float = 1.0,
    shard_bytes: int | None = None,
) -> PitmanYorModel:
    """Train on all tokens in `text`, retaining the table counts of `samples` Gibbs sweeps after convergence.

    The chain has converged when, after at least `burn_in` sweeps, a sweep changes the table counts at both levels
    by no more than the relative `CONVERGENCE_TOLERANCE` or the expected sampling noise, whichever is larger.

    Tokens are the ASCII-lowercased words plus one end token per text; a null text has only the end token. Rows are
    not deduplicated. Both discounts are estimated from the number of bigrams and words seen once and twice.
    """
    if samples < 1 or burn_in < 0 or strength <= 0:
        raise ValueError("At least one sample and a positive strength are needed.")
    texts_df = docs.select(text_bytes().alias("text"))
    corpus_bytes = texts_df.agg(F.sum(F.length("text") + 8)).first()[0] or 1
    shard_bytes = shard_bytes or _choose_shard_bytes(corpus_bytes)
    shards = math.ceil(corpus_bytes / shard_bytes)
    placement = ShardPlacement(docs.sparkSession, shards)

    with short_lived_shuffles(docs.sparkSession):
        counts_df = map_batches(
            texts_df,
            MESSAGE_SCHEMA,
            partial(_count_pairs, shards=shards, block_bytes=shard_bytes),
        )
        merge_pairs = partial(_merge_pairs, shards=shards, samples=samples)
        pairs_df, pair_metrics = _materialize_messages(
            deliver([counts_df], shards, merge_pairs), placement, 3
        )
        vocabulary, word_metrics = _materialize_messages(
            deliver([_TALLIES.among(pairs_df)], shards, _merge_words), placement, 3
        )
        (token_count, *rare_pair_counts), (vocab_size, *rare_word_counts) = (
            pair_metrics,
            word_metrics,
        )
        discounts = _estimate_discount(*rare_pair_counts), _estimate_discount(
            *rare_word_counts
        )
        franchise = Franchise(
            shards, int(token_count), int(vocab_size), *discounts, strength
        )
        franchise, state_df, sample_dfs = _run_gibbs_sampler(
            franchise, placement, pairs_df, vocabulary, burn_in, samples
        )
        messages = list(map(_SAMPLE.among, sample_dfs))
        shard_state = [_VOCABULARY.among(vocabulary), _DISHES.among(state_df)]
        summary_df = deliver(
            messages,
            shards,
            partial(_summarise, franchise=franchise),
            placement,
            shard_state,
        )
        records_df, _ = _materialize_messages(
            summary_df.unionByName(_PAIRS.among(pairs_df).select(*summary_df.columns)),
            placement,
        )
    release(pairs_df, vocabulary, state_df, *sample_dfs)
    return PitmanYorModel(franchise, records_df, placement)


def score_texts(
    docs: DataFrame, model: PitmanYorModel, block_bytes: int | None = None
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` (tokens seen in training), `score`, `perplexity` and `base_score`.

    `score` sums the log10 of each token's predictive probability, which is averaged over the model's samples.
    `base_score` is a smoothed unigram baseline. A null text is scored as a single end token.

    Texts are stored in blocks. Each block looks up each distinct word and bigram once, so frequent words do not skew
    the load on the shards. Responses are materialized, so the result no longer depends on the model.
    Task memory scales with the longest text in the task.
    """
    franchise = model.franchise
    score_schema = StructType.fromDDL(_SCORE_SCHEMA)
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("text", *score_schema.names)
    ]
    input_df = docs.select(*map(quoted, passthrough_cols), text_bytes()).toDF(
        *(f"carried_{n}" for n in range(len(passthrough_cols))), "text"
    )
    pack_fn = partial(
        _pack_blocks,
        block_bytes=block_bytes or _choose_shard_bytes(6 * franchise.tokens),
    )
    blocks_df, block_count = materialize_with_count(
        map_batches(input_df, MESSAGE_SCHEMA, pack_fn)
    )

    response_dfs = []
    with short_lived_shuffles(docs.sparkSession):
        for topic in (_PAIRS, franchise.words):
            request_df = map_batches(
                blocks_df,
                MESSAGE_SCHEMA,
                partial(_send_lookup_requests, shards=franchise.shards, records=topic),
            )
            lookup_fn, shard_state = partial(_serve_lookup_requests, records=topic), [
                topic.among(model.parcels)
            ]
            response_df = materialize(
                deliver(
                    [request_df], franchise.shards, lookup_fn, model.homes, shard_state
                )
            )
            response_dfs.append(response_df)
    schema = StructType([*input_df.drop("text").schema.toNullable(), *score_schema])
    scored_df = for_each_shard(
        [blocks_df, *response_dfs],
        block_count,
        partial(_score_block, franchise=franchise),
        schema,
    )
    return scored_df.toDF(*passthrough_cols, *score_schema.names).withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _run_gibbs_sampler(
    franchise: Franchise,
    placement: ShardPlacement,
    state_df: DataFrame,
    vocabulary: DataFrame,
    burn_in: int,
    samples: int,
) -> tuple[Franchise, DataFrame, list[DataFrame]]:
    """Run Gibbs sweeps and return the franchise with `parents` set, the final state, and per-sample word records."""

    def run_parent_step(
        sweep: int, earlier_tables: float
    ) -> tuple[DataFrame, list[float]]:
        resample_fn = partial(
            _resample_parent,
            franchise=franchise,
            sweep=sweep,
            earlier_tables=earlier_tables,
        )
        messages = [_TABLES.among(state_df)]
        shard_state = [_VOCABULARY.among(vocabulary), _WORD_INDICES.among(vocabulary)]
        return _materialize_messages(
            deliver(messages, franchise.shards, resample_fn, placement, shard_state),
            placement,
            3,
        )

    sample_dfs = []
    parent_totals = []
    converged = False
    parent_df, (*totals, mass) = run_parent_step(0, franchise.distinct_tokens)
    for sweep in count():
        resample_fn = partial(
            _resample_contexts,
            franchise=franchise,
            sweep=sweep,
            mass=mass,
            retain=converged,
        )
        messages, shard_state = [_DRAWS.among(parent_df)], [_DISHES.among(state_df)]
        next_state_df, _ = _materialize_messages(
            deliver(messages, franchise.shards, resample_fn, placement, shard_state),
            placement,
        )
        if sweep:
            release(state_df)
        if not sample_dfs:
            release(parent_df)
        state_df, previous_totals = next_state_df, totals
        parent_df, (*totals, mass) = run_parent_step(sweep + 1, totals[1])
        if converged:
            sample_dfs.append(parent_df)
            parent_totals.append(tuple(map(int, totals)))
        if len(sample_dfs) == samples:
            break
        converged |= sweep + 1 >= burn_in and all(
            map(_has_converged, previous_totals, totals)
        )
    return (
        replace(franchise, parents=tuple(parent_totals), sweeps=sweep + 1),
        state_df,
        sample_dfs,
    )


def _has_converged(before: float, after: float) -> bool:
    return abs(after - before) <= max(CONVERGENCE_TOLERANCE * before, math.sqrt(before))


def _choose_shard_bytes(corpus_bytes: int) -> int:
    """Scale shard size with the square root of the corpus size above a few terabytes, to avoid tiny messages."""
    return min(max(math.isqrt(16 * corpus_bytes), LEAST_SHARD_BYTES), MOST_SHARD_BYTES)


def _estimate_discount(seen_once: float, seen_twice: float) -> float:
    """Estimate the discount following Ney et al. (1994), clamped to the range the sampler supports."""
    return min(
        max((seen_once + 1) / (seen_once + 2 * seen_twice + 2), LEAST_DISCOUNT),
        MOST_DISCOUNT,
    )


def _materialize_messages(
    messages_df: DataFrame, placement: ShardPlacement, metric_count: int = 0
) -> tuple[DataFrame, list[float]]:
    """Materialize messages by topic and sum the metrics reported by the shards."""
    aggregations = {
        f"figure_{index}": F.sum(F.col("figures")[index])
        for index in range(metric_count)
    }
    stored_df, metrics = placement.store(messages_df, **aggregations)
    return stored_df, [metrics.get(name) or 0 for name in aggregations]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in rebatch_by_size(batches, "text", block_bytes // 16):
        buffer.append(batch)
        buffered_bytes += pc.sum(pc.binary_length(batch["text"])).as_py() + 8 * len(
            batch
        )
        if buffered_bytes >= block_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens in the block, prefixed with an end token, and the token count of each text."""
    tokens, counts = [np.array([_END_TOKEN])], []
    for batch in rebatch_by_size(block.to_batches(), "text"):
        words = Words([text.lower() for text in batch["text"].to_pylist()])
        tokens.append(
            np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
        )
        counts.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def _pair_keys(context: np.ndarray, word: np.ndarray, shards: int) -> np.ndarray:
    """Return a key per bigram, with the shard ID in the high bits and a fingerprint in the low bits."""
    return (
        mix64((3 * context + word).view(np.uint64)) % (shards << _FINGERPRINT_BITS)
    ).view(np.int64)


def _word_shards(words: np.ndarray, shards: int) -> np.ndarray:
    """Map word hashes to shard IDs, preserving sort order."""
    return ((words >> 32) + (1 << 31)) * shards >> 32


def _sum_by(number: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, number, values.astype(np.int64, copy=False))
    return sums


def _aggregate_pair_counts(
    shards: int, context: np.ndarray, word: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the key, context, word and total count of each distinct bigram, sorted by key."""
    keys = _pair_keys(context, word, shards)
    order = stable_argsort(keys)
    starts = run_starts(context[order], word[order])
    run_keys = keys[order[starts]]
    colliding_keys = np.unique(run_keys[1:][run_keys[1:] == run_keys[:-1]])
    if len(colliding_keys):
        # On a hash collision, occurrences of different bigrams may be interleaved.
        positions = np.flatnonzero(np.isin(keys[order], colliding_keys))
        row_indices = order[positions]
        order[positions] = row_indices[
            np.lexsort((word[row_indices], context[row_indices], keys[row_indices]))
        ]
        starts = run_starts(context[order], word[order])
    counts = run_sums(counts[order], np.append(starts, len(keys)))
    order = order[starts]
    return [keys[order], context[order], word[order], counts]


def _count_pairs(
    batches: Iterator[pa.RecordBatch], shards: int, block_bytes: int
) -> Iterator:
    def build_messages(block: pa.Table) -> Iterator[Message]:
        tokens, _ = _tokens(block)
        keys, *fields = _aggregate_pair_counts(
            shards, tokens[:-1], tokens[1:], np.broadcast_to(1, len(tokens) - 1)
        )
        return _COUNTS.deal(
            TaskContext.get().partitionId(), keys >> _FINGERPRINT_BITS, *fields
        )

    return (
        zip(*build_messages(block)) for block in _coalesce_batches(batches, block_bytes)
    )


class _PairVocabulary:
    """Dictionary-encoded bigrams: `context` and `word` are indices into the distinct `words`."""

    def __init__(self, context: np.ndarray, word: np.ndarray):
        self.words, indices = unique_with_inverse(np.concatenate([context, word]))
        self.context = indices[: len(context)]
        self.word = indices[len(context) :]

    def totals(self, values: np.ndarray) -> list[np.ndarray]:
        """Sum per-bigram values by context and by word."""
        return [
            _sum_by(indices, values, len(self.words))
            for indices in (self.context, self.word)
        ]

    def tell(
        self, topic: Topic, origin: int, shards: int, *fields: np.ndarray
    ) -> Iterator[Message]:
        """Send one record per word to its shard, in vocabulary order."""
        return topic.deal(origin, _word_shards(self.words, shards), *fields)


def _merge_pairs(inbox: Inbox, shards: int, samples: int) -> Iterator[Message]:
    shard, (keys, context, word, counts) = inbox.address, _aggregate_pair_counts(
        shards, *inbox.read(_COUNTS)
    )
    is_singleton = counts == 1
    vocab = _PairVocabulary(context, word)
    yield report_metrics(shard, counts.sum(), is_singleton.sum(), (counts == 2).sum())
    yield _PAIRS.pack(
        shard,
        shard,
        keys[is_singleton],
        counts[is_singleton],
        counts[is_singleton] * samples,
    )
    in_repeated_pair = sum(vocab.totals(~is_singleton)) > 0
    yield from vocab.tell(
        _TALLIES,
        shard,
        shards,
        vocab.words,
        vocab.totals(counts)[1],
        *vocab.totals(is_singleton),
        in_repeated_pair,
    )

    context = context[~is_singleton]
    word = word[~is_singleton]
    counts = counts[~is_singleton]
    vocab = _PairVocabulary(context, word)
    yield _DISHES.pack(shard, shard, context, word, counts, np.zeros_like(counts))
    # Initialize the chain with the power law that table counts approximately follow.
    yield from vocab.tell(_TABLES, shard, shards, *vocab.totals(np.rint(counts**0.75)))


def _merge_words(inbox: Inbox) -> Iterator[Message]:
    word_hashes, *partial_counts, in_repeated_pair = inbox.read(_TALLIES)
    words, word_indices = np.unique(word_hashes, return_inverse=True)
    counts, *singleton_counts = (
        _sum_by(word_indices, values, len(words)) for values in partial_counts
    )
    yield report_metrics(
        inbox.address, len(words), (counts == 1).sum(), (counts == 2).sum()
    )
    yield _VOCABULARY.pack(
        inbox.address, inbox.address, words, counts, *singleton_counts
    )
    yield _WORD_INDICES.pack(
        inbox.address, inbox.address, word_indices[in_repeated_pair > 0]
    )


def _resample_parent(
    inbox: Inbox, franchise: Franchise, sweep: int, earlier_tables: float
) -> Iterator[Message]:
    """Resample parent table counts, then draw each word's new-table weight and unnormalized parent probability."""
    shard = inbox.address
    strength = franchise.strength
    discount = franchise.parent_discount
    (words, _, *singleton_counts), (word_indices,), table_counts = map(
        inbox.read, (_VOCABULARY, _WORD_INDICES, _TABLES)
    )
    context_tables, customers = (
        fixed + _sum_by(word_indices, sampled, len(words))
        for fixed, sampled in zip(singleton_counts, table_counts)
    )

    # Derive seeds from the sweep and shard so that task retries are deterministic.
    parent_weight = np.random.default_rng([0, sweep]).gamma(
        strength / discount + earlier_tables
    )
    rng = np.random.default_rng([1, sweep, shard])
    base_prob = 1 / (franchise.distinct_tokens + 1)
    tables = sample_tables(
        customers,
        np.full(len(words), discount * parent_weight * base_prob),
        discount,
        rng,
    )
    mass = rng.gamma(
        customers
        - discount * tables
        + (strength + discount * earlier_tables) * base_prob
    )
    context_weights = rng.gamma(strength / franchise.discount + context_tables)

    # Round each shard's mass up to a multiple of a power of two so that the total is independent of summation order.
    yield report_metrics(
        shard, customers.sum(), tables.sum(), np.ceil(mass.sum() * 256) / 256
    )
    yield _SAMPLE.pack(sweep, shard, context_tables, customers, tables)
    packed_draws = (
        np.column_stack([context_weights, mass]).astype(np.float32).view(np.int64)[:, 0]
    )
    yield from inbox.reply(_TABLES, _DRAWS, packed_draws[word_indices])


def _resample_contexts(
    inbox: Inbox, franchise: Franchise, sweep: int, mass: float, retain: bool
) -> Iterator[Message]:
    shard, (context, word, customers, table_sums) = inbox.address, inbox.read(_DISHES)
    vocab, (context_weights, word_mass) = (
        _PairVocabulary(context, word),
        inbox.read(_DRAWS).view(np.float32).reshape(-1, 2).astype(float).T,
    )
    weights = (
        franchise.discount
        * context_weights[vocab.context]
        * word_mass[vocab.word]
        / mass
    )
    tables = sample_tables(
        customers, weights, franchise.discount, np.random.default_rng([2, sweep, shard])
    )
    yield _DISHES.pack(
        shard, shard, context, word, customers, table_sums + retain * tables
    )
    yield from vocab.tell(_TABLES, shard, franchise.shards, *vocab.totals(tables))


def _summarise(inbox: Inbox, franchise: Franchise) -> Iterator[Message]:
    shard, (context, word, *pair_stats) = inbox.address, inbox.read(_DISHES)
    yield _PAIRS.pack(
        shard, shard, _pair_keys(context, word, franchise.shards), *pair_stats
    )
    if inbox.parcels(_VOCABULARY):
        samples = np.vstack(
            [_SAMPLE.unpack(message) for message in inbox.parcels(_SAMPLE)]
        )
        yield franchise.words.pack(shard, shard, *inbox.read(_VOCABULARY)[:2], *samples)


def _pack_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator:
    """Serialize each block as a message: its `size` distinct words, then its rows with dictionary-encoded tokens."""
    for block_id, block in enumerate(
        _coalesce_batches(batches, block_bytes), TaskContext.get().partitionId() << 32
    ):
        tokens, counts = _tokens(block)
        words, word_indices = unique_with_inverse(tokens[1:])
        token_lists = pa.ListArray.from_arrays(counts_to_offsets(counts), word_indices)
        rows = block.drop_columns("text").append_column("tokens", token_lists)
        stream = pa.BufferOutputStream()
        stream.write(words)
        with pa.ipc.new_stream(
            stream, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(rows.combine_chunks())
        yield zip(
            Message(
                block_id,
                block_id,
                len(words),
                stream.getvalue().to_pybytes(),
                None,
                _BLOCK.name,
            )
        )


class _Block:
    """A deserialized block: its distinct `words`, its `rows`, and each token's `context` and `word` indices."""

    def __init__(self, payload: bytes, size: int):
        self.words = np.frombuffer(payload, np.int64, size)
        rows = pa.ipc.open_stream(pa.py_buffer(payload)[self.words.nbytes :]).read_all()
        tokens = rows["tokens"].combine_chunks()
        self.rows = rows.drop_columns("tokens").append_column(
            "n_tokens", tokens.value_lengths().cast(pa.int64())
        )
        self.word = tokens.flatten().to_numpy()
        # The last token is an end token, so it wraps around to become the first token's context.
        self.context = np.roll(self.word, 1)

    def pair_keys(self, shards: int) -> np.ndarray:
        """Return the bigram key for each token and its context."""
        return _pair_keys(self.words[self.context], self.words[self.word], shards)


def _response_topic(records: Topic) -> Topic:
    return Topic(f"known_{records.name}", records.fields - 1)


def _send_lookup_requests(
    batches: Iterator[pa.RecordBatch], shards: int, records: Topic
) -> Iterator:
    """Send each block's distinct keys, in ascending order, to the shards that hold the matching records."""
    for batch in batches:
        for block_id, size, payload in zip(
            batch["address"].to_pylist(), batch["size"].to_pylist(), batch["payload"]
        ):
            if records == _PAIRS:
                keys = np.sort(_Block(payload.as_buffer(), size).pair_keys(shards))
                keys = keys[run_starts(keys)]
                yield zip(*_KEYS.deal(block_id, keys >> _FINGERPRINT_BITS, keys))
            else:
                words = np.frombuffer(payload.as_buffer(), np.int64, size)
                yield zip(*_KEYS.deal(block_id, _word_shards(words, shards), words))


def _serve_lookup_requests(inbox: Inbox, records: Topic) -> Iterator[Message]:
    """Respond to each key with its record's value fields, or zeros if the key is missing."""
    lookup_table = np.pad(inbox.read(records), [(0, 0), (0, 1)])
    return inbox.reply(
        _KEYS,
        _response_topic(records),
        *lookup_table[1:].take(
            _find_key_indices(lookup_table[0], *inbox.read(_KEYS)), axis=1
        ),
    )


def _find_key_indices(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return each query key's index in `keys[:-1]`, or the index of the trailing sentinel if it is missing."""
    # Both the records and each block's keys arrive in long sorted runs, so binary search is cheaper than hashing.
    order = np.argsort(keys[:-1], kind="stable")
    indices = np.append(order, len(order))[np.searchsorted(keys[order], query_keys)]
    indices[keys[indices] != query_keys] = len(order)
    return indices


def _score_block(inbox: Inbox, franchise: Franchise) -> pa.Table:
    (message,) = inbox.parcels(_BLOCK)
    block = _Block(message.payload, message.size)
    sample_count = len(franchise.parents)
    strength = franchise.strength
    base_prob = 1 / (franchise.distinct_tokens + 1)

    def discount_counts(customers: np.ndarray, table_sums: np.ndarray) -> np.ndarray:
        return customers * sample_count - franchise.discount * table_sums

    pair_indices = unique_with_inverse(block.pair_keys(franchise.shards))[1]
    token_probs = discount_counts(*inbox.read(_response_topic(_PAIRS)))[pair_indices]
    counts, *samples = inbox.read(_response_topic(franchise.words))
    for sample_index, (total_customers, total_tables) in enumerate(franchise.parents):
        context_tables, parent_customers, parent_tables = samples[
            _SAMPLE.fields * sample_index :
        ][: _SAMPLE.fields]
        base_mass = (strength + franchise.parent_discount * total_tables) * base_prob
        parent_probs = (
            parent_customers - franchise.parent_discount * parent_tables + base_mass
        ) / (strength + total_customers)
        token_probs += (strength + franchise.discount * context_tables)[
            block.context
        ] * parent_probs[block.word]
    # Every token has exactly one successor, so a word's count is also its restaurant's customer count.
    token_probs /= (sample_count * (strength + counts))[block.context]
    unigram_probs = (counts + UNIGRAM_SMOOTHING) / (
        franchise.tokens + UNIGRAM_SMOOTHING / base_prob
    )

    def sum_per_text(values: np.ndarray) -> pa.Array:
        return pa.array(
            run_sums(values, counts_to_offsets(block.rows["n_tokens"].to_numpy()))
        )

    return (
        block.rows.append_column("n_known", sum_per_text(np.sign(counts)[block.word]))
        .append_column("base_score", sum_per_text(np.log10(unigram_probs)[block.word]))
        .append_column("score", sum_per_text(np.log10(token_probs.clip(max=1))))
    )
