"""Test the Pitman-Yor model against exact counts, enumerated seating arrangements and a reference Gibbs sampler."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from appgauge.llm import language_model, seating
from appgauge.llm.language_model import (
    _aggregate_pair_counts,
    score_texts,
    train_language_model,
)
from appgauge.llm.parcels import (
    MESSAGE_SCHEMA,
    SHARDS_PER_TASK,
    ShardPlacement,
    Topic,
    deliver,
    report_metrics,
)
from appgauge.llm.queries import document_perplexities
from appgauge.llm.seating import log_normalised_stirling, sample_tables
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_records, values


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_stats(text, counts, total_tokens):
    tokens = tokenize_text(text)
    base_score = sum(
        math.log10((counts[token] + 0.1) / (total_tokens + 0.1 * (len(counts) + 1)))
        for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), base_score


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir
):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    result = to_records(document_perplexities(spark, sample_dir))
    counts = Counter(
        token
        for row in result
        if not row["held_out"]
        for token in tokenize_text(texts[row["doc_id"]])
    )
    assert len(result) == len(texts) and {row["train_tokens"] for row in result} == {
        counts.total()
    }
    for row in result:
        expected = reference_unigram_stats(
            texts[row["doc_id"]], counts, row["train_tokens"]
        )
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            expected, rel=1e-10
        )
    gains = [row["score"] - row["base_score"] for row in result if row["held_out"]]
    assert sum(gains) > 0 and np.mean(np.array(gains) > 0) > 0.8


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS[:10], []])
def test_scores_edge_cases_across_many_shards(spark, training):
    model = train_language_model(
        create_documents_df(spark, training), burn_in=0, samples=1, shard_bytes=100
    )
    scored_df = score_texts(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        model,
        block_bytes=500,
    )
    counts = Counter(token for _, text in training for token in tokenize_text(text))
    expected = sort_rows(
        (doc_id, *reference_unigram_stats(text, counts, counts.total()))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert values(scored_df, "doc_id", "n_tokens", "n_known", "base_score") == [
        pytest.approx(row) for row in expected
    ]
    assert all(
        -math.inf < score <= 0 and extra == "extra"
        for score, extra in values(scored_df, "score", "a.b")
    )


def test_partial_bigram_hash_collision_preserves_word_counts(spark):
    # Synthetic words chosen so that both bigram hashes share the same low 40 bits.
    texts = ["w1606 w1379", "w833 w1414", "w833 w1414"]
    docs_df = create_documents_df(spark, enumerate(texts))
    scored_df = score_texts(
        docs_df, train_language_model(docs_df, burn_in=0, samples=1)
    )
    counts = Counter(token for text in texts for token in tokenize_text(text))
    expected = [
        (doc_id, *reference_unigram_stats(text, counts, counts.total()))
        for doc_id, text in enumerate(texts)
    ]
    assert values(scored_df, "doc_id", "n_tokens", "n_known", "base_score") == [
        pytest.approx(row) for row in expected
    ]


def test_bigrams_with_colliding_keys_are_counted_separately():
    keys, *bigram_columns = _aggregate_pair_counts(
        1, np.array([1, 2, 1, 2]), np.array([7, 4, 7, 4]), np.array([1, 10, 2, 20])
    )
    assert keys[0] == keys[1] and sorted(zip(*bigram_columns)) == [
        (1, 7, 3),
        (2, 4, 30),
    ]


def test_scores_are_independent_of_shard_count(spark):
    # Every bigram and word is unique, so there is only one seating arrangement and training is deterministic.
    words = [f"w{i}" for i in range(9000)]
    train_df = create_documents_df(spark, [(0, " ".join(words))])
    docs_df = create_documents_df(
        spark,
        [
            (0, " ".join(words[::-1] + words)),
            (1, " ".join(words[:9])),
            (2, " ".join(words[::2])),
        ],
    )
    few_shards_model, many_shards_model = (
        train_language_model(train_df, burn_in=0, samples=1, shard_bytes=size)
        for size in (10**6, 90)
    )
    assert many_shards_model.franchise.shards > 512
    assert values(score_texts(docs_df, many_shards_model, block_bytes=90)) == values(
        score_texts(docs_df, few_shards_model)
    )


def test_responses_preserve_request_order(spark):
    num_shards = 532
    request_topic = Topic("asked", 1)
    response_topic = Topic("answered", 1)
    addresses = [
        np.arange(2 * num_shards if sender < 3 else 4) // 2
        for sender in range(num_shards)
    ]
    requests = [
        10_000 * sender + np.arange(len(destinations))
        for sender, destinations in enumerate(addresses)
    ]
    messages = [
        message
        for sender in range(num_shards)
        for message in request_topic.deal(sender, addresses[sender], requests[sender])
    ]

    requests_df = spark.createDataFrame(messages, MESSAGE_SCHEMA)
    responses_df = deliver(
        [requests_df],
        4,
        lambda inbox: inbox.reply(
            request_topic, response_topic, -inbox.read(request_topic)[0]
        ),
    )
    received_df = deliver(
        [responses_df],
        4,
        lambda inbox: [report_metrics(inbox.address, *inbox.read(response_topic)[0])],
    )
    assert values(received_df, "address", "figures") == [
        (sender, list(-payload)) for sender, payload in enumerate(requests)
    ]


def test_stored_state_and_messages_are_colocated_in_balanced_partitions(spark):
    num_shards = 43
    state_topic = Topic("own", 1)
    message_topic = Topic("sent", 1)
    messages = [state_topic.pack(shard, shard, [shard]) for shard in range(num_shards)]
    messages += [
        message_topic.pack(shard, shard + 1, [shard]) for shard in range(num_shards - 1)
    ]
    placement = ShardPlacement(spark, num_shards)
    tables_before = spark.catalog.listTables()
    stored_df, _ = placement.store(spark.createDataFrame(messages, MESSAGE_SCHEMA))
    assert spark.catalog.listTables() == tables_before

    def report_partition_and_payloads(inbox):
        return [
            report_metrics(
                inbox.address,
                TaskContext.get().partitionId(),
                *inbox.read(state_topic)[0],
                *inbox.read(message_topic)[0],
            )
        ]

    reports = values(
        deliver(
            [message_topic.among(stored_df)],
            num_shards,
            report_partition_and_payloads,
            placement,
            [state_topic.among(stored_df)],
        ),
        "address",
        "figures",
    )
    assert [metrics[1:] for _, metrics in reports] == [
        [0],
        *([shard, shard - 1] for shard in range(1, num_shards)),
    ]
    assert (
        max(Counter(metrics[0] for _, metrics in reports).values()) == SHARDS_PER_TASK
    )


def test_stored_model_state_is_never_shuffled(spark, monkeypatch):
    unshuffled_topics, shuffled_topics = set(), set()

    def collect_scanned_topics(node, is_shuffled=False):
        if node.nodeName().startswith("Scan parquet"):
            (shuffled_topics if is_shuffled else unshuffled_topics).update(
                re.findall(r"topic#\d+ = (\w+)", node.toString())
            )
        for i in range(node.children().size()):
            collect_scanned_topics(
                node.children().apply(i), is_shuffled or node.nodeName() == "Exchange"
            )

    def deliver_spy(*args):
        result_df = deliver(*args)
        collect_scanned_topics(
            result_df._jdf.queryExecution().executedPlan().initialPlan()
        )
        return result_df

    monkeypatch.setattr(language_model, "deliver", deliver_spy)
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS[:10], *enumerate(["to be or not to be"] * 30)]
    )
    score_texts(
        docs_df, train_language_model(docs_df, burn_in=0, samples=1, shard_bytes=100)
    )
    assert (
        unshuffled_topics >= {"dishes", "vocabulary", "pairs", "words"}
        and shuffled_topics
        and not unshuffled_topics & shuffled_topics
    )


def test_gibbs_sweep_shuffles_counts_without_word_hashes(spark, monkeypatch):
    payload_stats = []

    def deliver_spy(message_dfs, *args):
        table_counts_df = message_dfs[0].filter(F.col("topic") == "tables")
        payload_stats.extend(
            values(
                table_counts_df.groupBy("topic").agg(
                    F.sum(F.length("payload")), F.sum("size")
                )
            )
        )
        return deliver(message_dfs, *args)

    monkeypatch.setattr(language_model, "deliver", deliver_spy)
    text = " ".join(f"w{i}" for i in range(3000))
    train_language_model(
        create_documents_df(spark, [(0, text), (1, text), (2, None)]),
        burn_in=0,
        samples=1,
    )
    # A word's hash alone would take eight bytes.
    assert payload_stats and all(
        num_bytes < 2 * num_words for _, num_bytes, num_words in payload_stats
    )


class ChineseRestaurantProcess:
    """Reference sampler that tracks each table explicitly and adds or removes one customer at a time."""

    def __init__(self, discount, parent, rng):
        self.discount = discount
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)

    def weights(self, dish):
        base_prob = (
            self.parent.probability(dish)
            if isinstance(self.parent, ChineseRestaurantProcess)
            else self.parent
        )
        new_table_weight = (
            1 + self.discount * sum(map(len, self.tables.values()))
        ) * base_prob
        return [*(size - self.discount for size in self.tables[dish]), new_table_weight]

    def probability(self, dish):
        return sum(self.weights(dish)) / (1 + sum(map(sum, self.tables.values())))

    def move(self, dish, change):
        tables = self.tables[dish]
        weights = self.weights(dish) if change > 0 else self.tables[dish]
        (table_index,) = self.rng.choices(range(len(weights)), weights)
        sizes = [
            size + change * (i == table_index) for i, size in enumerate([*tables, 0])
        ]
        self.tables[dish] = [size for size in sizes if size]
        if len(self.tables[dish]) != len(tables) and isinstance(
            self.parent, ChineseRestaurantProcess
        ):
            self.parent.move(dish, change)


@pytest.mark.parametrize("sweeps", [{}, {"burn_in": 4, "samples": 6}])
def test_predictions_match_reference_gibbs_sampler(spark, sweeps):
    rng = random.Random(0)
    words = [f"w{rank}" for rank in range(40)]
    texts = [
        " ".join(rng.choices(words, [1 / (1 + rank) for rank in range(40)], k=20))
        for _ in range(50)
    ]
    model = train_language_model(
        create_documents_df(spark, enumerate(texts[:40])), shard_bytes=1000, **sweeps
    )
    franchise = model.franchise

    def get_bigrams(text):
        return list(zip([None, *tokenize_text(text)], tokenize_text(text)))

    parent = ChineseRestaurantProcess(
        franchise.parent_discount, 1 / (franchise.distinct_tokens + 1), rng
    )
    restaurants = defaultdict(
        lambda: ChineseRestaurantProcess(franchise.discount, parent, rng)
    )
    sampled_probs = defaultdict(list)
    for sweep in range(120):
        for context, word in (
            bigram for text in texts[:40] for bigram in get_bigrams(text)
        ):
            for change in (-1, 1) if sweep else (1,):
                restaurants[context].move(word, change)
        for context, word in {bigram for text in texts for bigram in get_bigrams(text)}:
            sampled_probs[context, word].append(restaurants[context].probability(word))

    expected = [
        sum(
            math.log10(np.mean(sampled_probs[bigram][40:]))
            for bigram in get_bigrams(text)
        )
        for text in texts
    ]
    scored_df = score_texts(create_documents_df(spark, enumerate(texts)), model)
    scores = [score for _, score in values(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(expected, rel=0.02) and sum(scores) == pytest.approx(
        sum(expected), rel=0.005
    )


def test_sampled_table_counts_match_exhaustive_enumeration():
    seatings = [((1,), 1.0)]
    for _ in range(5):
        new_table_seatings = [((*sizes, 1), weight * 0.8) for sizes, weight in seatings]
        seatings = new_table_seatings + [
            ((*sizes[:table], size + 1, *sizes[table + 1 :]), weight * (size - 0.6))
            for sizes, weight in seatings
            for table, size in enumerate(sizes)
        ]
    expected = np.bincount(
        [len(sizes) for sizes, _ in seatings], [weight for _, weight in seatings]
    )
    samples = sample_tables(
        np.full(50_000, 6), np.full(50_000, 0.8), 0.6, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        expected / expected.sum(), abs=0.01
    )


@pytest.mark.parametrize("weight", [1e-4, 0.5, 20, 600, 1e5])
def test_table_count_distribution_is_consistent_across_tabulation_limit(weight):
    exact, approximate = (
        sample_tables(
            np.full(4000, customers),
            np.full(4000, weight),
            0.75,
            np.random.default_rng(0),
        )
        for customers in (
            seating.MAX_TABULATED_CUSTOMERS,
            seating.MAX_TABULATED_CUSTOMERS + 1,
        )
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.6)


def log_stirling_row(customers, discount):
    """Compute log S(customers, t) for t = 1..customers using the generalised Stirling number recurrence."""
    row = np.zeros(1)
    for num_seated in range(1, customers):
        existing_table_term = (
            np.log(num_seated - discount * np.arange(1, num_seated + 1)) + row
        )
        row = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
        )
    return row


@pytest.mark.parametrize("discount", [0.5, 0.75, 0.95])
@pytest.mark.parametrize("customers", [513, 4000])
def test_sampling_matches_stirling_recurrence_for_large_customer_counts(
    customers, discount
):
    row = log_stirling_row(customers, discount)
    tables = np.arange(1, customers + 1)
    integrated = log_normalised_stirling(
        np.full(customers, customers), tables, discount
    ) + math.lgamma(customers)
    assert np.abs(integrated - row).max() < 1e-6
    for weight in (0.7, 30, 3000, 1e6):
        unnormalised_pmf = np.exp(
            row + tables * math.log(weight) - (row + tables * math.log(weight)).max()
        )
        samples = sample_tables(
            np.full(2500, customers),
            np.full(2500, weight),
            discount,
            np.random.default_rng(0),
        )
        empirical_pmf = np.bincount(samples - 1, minlength=customers) / len(samples)
        assert (
            np.abs(
                np.cumsum(empirical_pmf - unnormalised_pmf / unnormalised_pmf.sum())
            ).max()
            < 0.04
        )


def test_stirling_ratios_match_closed_form_for_one_billion_customers():
    customers = np.full(4, 10**9)
    tables = np.array([1, 1000, 10**6, 5 * 10**8])
    log_ratios = log_normalised_stirling(
        customers, tables + 1, 0.5
    ) - log_normalised_stirling(customers, tables, 0.5)
    assert log_ratios == pytest.approx(
        np.log(4 * (customers - tables) / (2 * customers - tables - 1) / tables),
        abs=1e-4,
    )
