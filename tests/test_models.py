"""Tests for the ML jobs: holdout quality, data leakage and edge-case inputs."""

import json
import time
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, inline, lit, lower, udf, unwrap_udt

from tests import by_hand
from tests.building import START_TIME, make_df
from tests.comparing import to_multiset
from wiredesk.errors import MissingInputError
from wiredesk.functions.text import WORD_PATTERN
from wiredesk.models import classifier, entities, forecast, queries, staying, topics
from wiredesk.models.name_kinds import classify_entity_types
from wiredesk.models.queries import CUTOFF
from wiredesk.sources.dataset import read_table

DAY = timedelta(days=1)


@pytest.fixture
def sample(datasets):
    return str(datasets / "sf0.01")


def held_out(spark, data_dir, label_col, predictions):
    """Return (label, prediction) pairs, matched on title, for labels at or after the cutoff."""
    by_title = {row.title: row for row in predictions}
    labels = read_table(spark, data_dir, "headline_labels").collect()
    holdout = (
        row
        for row in labels
        if row.labelled_at >= CUTOFF and row[label_col] and row.title in by_title
    )
    return [(row[label_col], by_title[row.title]) for row in holdout]


def test_category_model_accuracy_on_holdout(spark, sample):
    predictions = queries.headline_category_model(spark, sample).collect()
    assert (
        mean(
            label == row.category
            for label, row in held_out(spark, sample, "category", predictions)
        )
        > 0.75
    )
    assert all(0 <= row.confidence <= 1 for row in predictions)
    title_counts = Counter(
        row.title
        for row in read_table(spark, sample, "news_articles")
        .dropna(subset="title")
        .collect()
    )
    assert {row.title: row.table_rows for row in predictions} == title_counts


def test_tone_model_accuracy_on_holdout(spark, sample):
    holdout = held_out(
        spark, sample, "tone", queries.headline_tone_model(spark, sample).collect()
    )
    assert mean(label == row.tone for label, row in holdout) > 0.7
    negative, neutral, positive = (
        mean(row.tone_score for label, row in holdout if label == tone)
        for tone in classifier.TONES
    )
    assert -1 <= negative < neutral < positive <= 1


def test_saved_model_scores_unseen_titles_and_ignores_holdout_labels(spark, tmp_path):
    train_examples = [
        ("Great win", "positive"),
        ("Plain note", "neutral"),
        ("Plain memo", "neutral"),
        ("Great", "Odd"),
        (None, "negative"),
    ]
    labels = [
        (n, title, None, tone, CUTOFF - DAY)
        for n, (title, tone) in enumerate(train_examples)
    ]
    labels += [(9 + n, "Great win", None, "negative", CUTOFF) for n in range(9)]
    model_path = str(tmp_path / "model")
    classifier.train_classifier(
        make_df(spark, "headline_labels", labels), "tone", CUTOFF, model_path
    )
    assert (
        json.loads((tmp_path / "model" / "evaluation.json").read_text())["accuracy"]
        == 0
    )

    news_df = make_df(
        spark,
        "news_articles",
        [(title,) for title in ("GREAT WIN!", "", "unknown", None)],
    )
    scored_df = classifier.score_tone(
        news_df, classifier.HeadlineClassifier.load(model_path)
    )
    assert to_multiset(scored_df.select("title", "tone")) == to_multiset(
        [("GREAT WIN!", "positive"), ("", "neutral"), ("unknown", "neutral")]
    )


def test_scoring_time_does_not_scale_with_vocabulary_size(spark):
    titles_df = spark.range(150_000, numPartitions=1).selectExpr(
        "concat_ws(' ', id, id + 1, id + 2, id + 3) AS title"
    )

    def time_scoring(words_per_title):
        train_df = spark.range(0, 200_000, 1_000, numPartitions=2).selectExpr(
            f"concat_ws(' ', sequence(id + 1, id + {words_per_title})) AS title",
            "if(id % 3 = 0, 'positive', 'negative') AS label",
        )
        scored_df = classifier.HeadlineClassifier.train(train_df).score(titles_df)
        start = time.perf_counter()
        scored_df.write.format("noop").mode("append").save()
        return time.perf_counter() - start

    baseline_seconds = time_scoring(1)
    assert time_scoring(1_000) < 4 * baseline_seconds


def test_saved_category_model_is_fast_and_correct_with_large_vocabulary(
    spark, tmp_path
):
    news_df = spark.range(150_000).selectExpr(
        "concat_ws(' ', 'goal', id, id + 1) AS title"
    )

    def time_scoring(vocab_size):
        numbers = " ".join(map(str, range(vocab_size)))
        labels = [
            (1, f"goal {numbers}", "sports", None, CUTOFF - DAY),
            (2, f"vote {numbers}", "politics", None, CUTOFF - DAY),
            (3, "goal", "sports", None, CUTOFF - DAY),
            (4, "vote", "politics", None, CUTOFF - DAY),
        ]
        model_path = str(tmp_path / str(vocab_size))
        classifier.train_classifier(
            make_df(spark, "headline_labels", labels), "category", CUTOFF, model_path
        )
        scored_df = classifier.categorise(
            news_df, classifier.HeadlineClassifier.load(model_path)
        )
        start = time.perf_counter()
        assert dict(scored_df.groupBy("category").count().collect()) == {
            "sports": 150_000
        }
        return time.perf_counter() - start

    baseline_seconds = time_scoring(10)
    assert time_scoring(200_000) < 3 * baseline_seconds


def test_training_reads_each_title_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def make_title(number):
        read_count.add(1)
        return f"match {number}"

    label = expr("if(id % 2 = 0, 'sports', 'politics') AS label")
    train_df = spark.range(50, numPartitions=2).select(
        make_title("id").alias("title"), label
    )
    assert classifier.HeadlineClassifier.train(train_df).labels == [
        "politics",
        "sports",
    ]
    assert read_count.value == 50


def test_probabilities_match_spark_ml_for_pipeline_and_table_formats(spark, tmp_path):
    # Synthetic headlines.
    train_examples = [("News: cup final, cup won", "sports")] * 2 + [
        ("News: cup final, cup won", "politics"),
        ("news of the final vote", "politics"),
        ("Vote on café prices in the NEWS", "business"),
        ("News", "sports"),
    ]
    train_df = spark.createDataFrame(
        train_examples, "title STRING, label STRING"
    ).coalesce(1)
    texts = ["CUP won", "final vote vote", "Café", "news", "unheard of", "zebra", ""]
    titles_df = spark.range(1).select(explode(lit(texts)).alias("title"))
    hashing_stages = [
        RegexTokenizer(
            inputCol="title", outputCol="words", pattern=WORD_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="words", outputCol="hashed", numFeatures=1 << 18, binary=True
        ),
    ]

    def with_buckets(df):
        buckets = unwrap_udt("hashed")["indices"].cast("array<string>")
        return (
            PipelineModel(hashing_stages).transform(df).withColumn("buckets", buckets)
        )

    stages = [
        StringIndexer(
            inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
        ),
        CountVectorizer(
            inputCol="buckets", outputCol="features", maxDF=len(train_examples) - 1
        ),
        NaiveBayes(labelCol="label_no", smoothing=0.5),
    ]
    indexer, *fitted_stages = Pipeline(stages=stages).fit(with_buckets(train_df)).stages
    expected = {
        row.title: pytest.approx(dict(zip(indexer.labels, row.probability)), abs=1e-12)
        for row in PipelineModel(fitted_stages)
        .transform(with_buckets(titles_df))
        .collect()
    }

    PipelineModel([indexer, *hashing_stages, *fitted_stages]).save(
        str(tmp_path / "pipeline")
    )
    classifier.HeadlineClassifier.train(train_df).save(str(tmp_path / "table"))
    for model_dir in ("pipeline", "table"):
        scored_df = classifier.HeadlineClassifier.load(str(tmp_path / model_dir)).score(
            titles_df
        )
        assert {row.title: row.chances for row in scored_df.collect()} == expected


def test_predicts_majority_class_without_informative_features(spark, tmp_path):
    categories = ["politics", "sports", "sports"]
    labels = [
        (n, "Final", category, None, CUTOFF - DAY)
        for n, category in enumerate(categories)
    ]
    model_path = str(tmp_path / "model")
    classifier.train_classifier(
        make_df(spark, "headline_labels", labels), "category", CUTOFF, model_path
    )
    news_df = make_df(spark, "news_articles", [("Final",)])
    (row,) = classifier.categorise(
        news_df, classifier.HeadlineClassifier.load(model_path)
    ).collect()
    assert tuple(row) == ("Final", "sports", pytest.approx(2.5 / 4), 1)


def test_training_raises_without_labels(spark, tmp_path):
    with pytest.raises(MissingInputError):
        classifier.train_classifier(
            make_df(spark, "headline_labels", []),
            "category",
            CUTOFF,
            str(tmp_path / "model"),
        )


def assert_valid_topics(assignments):
    vocab = defaultdict(set)
    keywords = defaultdict(set)
    topics_by_title = defaultdict(set)
    for title, topic, topic_words in assignments:
        vocab[topic].update(by_hand.words(title))
        keywords[topic].add(topic_words)
        topics_by_title[title.lower()].add(topic)
    assert set(keywords) <= set(range(20))
    assert all(len(topic_ids) == 1 for topic_ids in topics_by_title.values())
    for topic, (topic_words,) in keywords.items():
        assert (
            1
            <= len(set(topic_words.split()) & vocab[topic])
            == len(topic_words.split())
            <= 5
        )


def test_topics_align_with_labelled_categories(spark, sample):
    assignments = queries.headline_topics(spark, sample).collect()
    assert_valid_topics(assignments)
    topic_by_title = {row.title: row.topic_id for row in assignments}
    assert max(Counter(topic_by_title.values()).values()) < len(topic_by_title) / 4

    category_counts = defaultdict(Counter)
    for label in read_table(spark, sample, "headline_labels").collect():
        if label.category and label.title in topic_by_title:
            category_counts[topic_by_title[label.title]][label.category] += 1
    assert sum(
        max(counts.values()) for counts in category_counts.values()
    ) > 0.65 * sum(counts.total() for counts in category_counts.values())


def test_no_topic_dominates_with_disjoint_vocabularies(spark, sample):
    titles = (
        read_table(spark, sample, "news_articles").select("title").distinct().collect()
    )
    rows = [
        (" ".join(f"{word}x{language}" for word in by_hand.words(title)),)
        for language in range(40)
        for (title,) in titles[language % 4 :: 4]
    ]
    sizes = (
        topics.find_topics(make_df(spark, "news_articles", rows))
        .groupBy("topic_id")
        .count()
    )
    sizes = [size for _, size in sizes.collect()]
    assert max(sizes) < sum(sizes) / 4


@pytest.mark.parametrize(
    "titles",
    [[], ["One"], ["One", "ONE", "two words"], [f"w{n} w{n // 2}x" for n in range(30)]],
)
def test_topic_model_handles_small_inputs(spark, titles):
    assignments = topics.find_topics(
        make_df(spark, "news_articles", zip([*titles, None, "?!"]))
    ).collect()
    assert sorted(row.title for row in assignments) == sorted(titles)
    assert_valid_topics(assignments)


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    forecast_df = forecast.forecast_week(
        read_table(spark, sample, "news_articles"), CUTOFF.date()
    )
    model_sse, baseline_sse = forecast.sum_squared_errors(forecast_df)
    assert model_sse < 0.75 * baseline_sse
    assert queries.source_volume_forecast(spark, sample).count() == forecast_df.count()


def test_forecast_ignores_duplicates_and_future_data(spark):
    steady_rows = [
        ("t", "Steady", CUTOFF - days * DAY, f"u{n}")
        for days in range(1, 29)
        for n in range(2)
    ]
    out_of_window_rows = [("t", "Steady", CUTOFF, f"u{n}") for n in range(9)] + [
        ("t", "New", CUTOFF, "u"),
        ("t", "Gone", CUTOFF - 29 * DAY, "u"),
    ]
    predictions = (
        forecast.forecast_week(
            make_df(spark, "news_articles", steady_rows * 2 + out_of_window_rows),
            CUTOFF.date(),
        )
        .orderBy("forecast_day")
        .collect()
    )
    assert [(row.source, row.actual_articles) for row in predictions] == [
        ("Steady", 9)
    ] + [("Steady", 0)] * 6
    assert [row.forecast_articles for row in predictions] == pytest.approx([2] * 7)


def test_retention_model_ranks_retained_articles_higher(spark, sample):
    scored_df = queries.headline_staying_power(spark, sample)
    positive_scores, negative_scores = (
        [row.stay_chance for row in scored_df.collect() if row.stayed == label]
        for label in (True, False)
    )
    auc = mean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
    assert auc > 0.62
    assert staying.compute_roc_auc(scored_df) == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize("copies", [[], [1, 1], [4, 1]])
def test_retention_probability_depends_only_on_first_row_per_url(spark, copies):
    train_rows = [
        (f"title {n}", None, CUTOFF - DAY, f"old{n}")
        for n, count in enumerate(copies)
        for _ in range(count)
    ]
    holdout_rows = [("title 0", None, CUTOFF, url) for url in "ab"] + [
        ("retitled", "Wire", CUTOFF + DAY, "a")
    ] * 3
    a, b = (
        staying.predict_retention(
            make_df(spark, "news_articles", train_rows + holdout_rows), CUTOFF
        )
        .orderBy("url")
        .collect()
    )
    assert (a.stayed, b.stayed) == (True, False)
    assert 0 <= a.stay_chance == b.stay_chance <= 1


def test_extracts_and_classifies_named_entities(spark):
    titles = [
        "Mira Olsen backs the budget in Brimton - Harbour Daily",
        "Budget fails near Port Ansel, as Olsen blames Vexa Labs",
        "Tarn & Co. opens\u00a0outside Brimton; Olsen’s plan waits",
        "Inside Vexa Labs: what went on inside",
        None,
    ]
    news_df = make_df(
        spark,
        "news_articles",
        [
            (title, "Harbour Daily", START_TIME, f"u{n}")
            for n, title in enumerate(titles)
        ]
        * 2,
    )
    assert to_multiset(
        entities.count_daily_mentions(news_df).drop("published_day")
    ) == to_multiset(
        [
            ("Mira Olsen", "person", 3),
            ("Brimton", "place", 2),
            ("Port Ansel", "place", 1),
            ("Vexa Labs", "firm", 2),
            ("Tarn & Co.", "firm", 1),
        ]
    )


def test_entities_from_other_titles_match_case_insensitively(spark):
    title = "Mira Olsen backs Vexa Labs in Brimton"
    titles = [title] * 50 + [title.lower(), title.upper(), title.title()]
    titles += ["Stocks Fall As Rates Rise Again", "The budget is late - Vexa Labs"]
    news = [(title, "Wire", START_TIME, f"u{n}") for n, title in enumerate(titles)]
    mentions_df = entities.count_daily_mentions(
        make_df(spark, "news_articles", news)
    ).drop("published_day")
    assert to_multiset(mentions_df) == to_multiset(
        [
            ("Mira Olsen", "person", 53),
            ("Vexa Labs", "firm", 54),
            ("Brimton", "place", 53),
        ]
    )


def test_extracted_entities_match_annotations(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/entity_labels.parquet").dropna()
    news_df = read_table(spark, sample, "news_articles").dropna()
    annotated_words = {
        word
        for row in labels_df.join(news_df, "title", "semi").collect()
        for annotation in row.marks
        for word in by_hand.words(annotation.name)
    }
    mentions = (
        entities.count_daily_mentions(news_df.join(labels_df, "title", "semi"))
        .select("entity")
        .collect()
    )
    extracted_words = {word for (entity,) in mentions for word in by_hand.words(entity)}
    assert len(extracted_words & annotated_words) > 0.9 * max(
        len(extracted_words), len(annotated_words)
    )


def test_entity_classifier_generalises_to_unlabelled_names(spark):
    people = ["Olsen", "Tarn", "Weller"]
    firms = ["Vexa", "Norda", "Quill"]
    titles = [f"Voters back {name} for mayor" for name in people]
    titles += [f"Investors sell {name} shares again" for name in [*firms, "Brimton"]]
    titles.append("The voters and investors care")
    news = [(title, "Wire", START_TIME, f"u{n}") for n, title in enumerate(titles)]
    annotations = [
        [
            ("Olsen", "person"),
            ("OLSEN", "person"),
            ("Olsen", "firm"),
            ("Tarn", "person"),
        ],
        [("Vexa", "firm"), (" Norda", "firm"), ("Brimton", "place")],
        [("Weller", None), ("Quill", "robot"), (None, "place"), None],
        None,
    ]
    labels_df = make_df(
        spark,
        "entity_labels",
        [(n, None, tags, START_TIME) for n, tags in enumerate(annotations)],
    )
    mentions_df = entities.count_daily_mentions(
        make_df(spark, "news_articles", news), labels_df
    )
    assert dict(mentions_df.select("entity", "entity_type").collect()) == {
        **dict.fromkeys(people, "person"),
        **dict.fromkeys(firms, "firm"),
        "Brimton": "place",
    }


def test_entity_classifier_returns_no_rows_without_matching_labels(spark):
    features_df = make_df(spark, "name STRING, cue STRING", [("Olsen", "after for")])
    assert (
        classify_entity_types(
            features_df, make_df(spark, "entity_labels", [])
        ).collect()
        == []
    )


def test_entity_classifier_beats_majority_baseline_on_holdout(spark, sample):
    labels_df = read_table(spark, sample, "entity_labels")
    train_annotations = F.filter("marks", lambda x: lower(x["name"]).rlike("^[a-r]"))
    news_df = read_table(spark, sample, "news_articles")
    mentions_df = entities.count_daily_mentions(
        news_df, labels_df.withColumn("marks", train_annotations)
    )
    predictions = dict(mentions_df.select("entity", "entity_type").collect())
    holdout_df = (
        labels_df.select(inline("marks")).dropna().where("name RLIKE '^[S-Z][a-z]+$'")
    )
    pairs = [
        (predictions[name], label)
        for name, label in holdout_df.distinct().collect()
        if name in predictions
    ]
    accuracy = sum(predicted == label for predicted, label in pairs) / len(pairs)
    baseline_accuracy = max(Counter(label for _, label in pairs).values()) / len(pairs)
    assert len(pairs) > 50
    assert accuracy > baseline_accuracy + 0.05
