"""Tests that the models beat naive baselines on a holdout set that is excluded from training."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from postmill.models import category, downloads, followers, tag_suggestions, themes
from postmill.models.workflow import train_and_predict
from postmill.schema import STORED_POST_SCHEMA
from postmill.sources.tables import read_table
from tests.rows import multiset, make_df, rows

SUPERVISED_MODELS = [category, followers, downloads, tag_suggestions]


@pytest.fixture(scope="module")
def store(spark, awkward_data):
    return read_table(spark, awkward_data, "post_store")


def is_held_out(post):
    return hashlib.md5(post.unique_id.encode()).hexdigest()[0] in "012"


def parse_tags(post):
    return {tag.strip(" ") for tag in (post.tag_list or "").lower().split(",")} - {""}


def read_quality_metrics(folder):
    return folder.spark.read.parquet((folder / "quality").path).first()


@pytest.mark.parametrize("model", SUPERVISED_MODELS)
def test_training_split_excludes_holdout_posts(store, model):
    train_df, _ = model.split(store)
    assert train_df.count() > 1000
    assert not any(map(is_held_out, train_df.collect()))


def test_category_model_beats_majority_class_baseline(store, folder):
    posts = store.collect()
    predictions = train_and_predict(category, store, folder).collect()
    class_counts = Counter(
        post.category for post in posts if post.category and not is_held_out(post)
    )
    assert len(predictions) == len(posts) - class_counts.total()
    assert all(
        row.predicted_category in class_counts and 0 <= row.confidence <= 1
        for row in predictions
    )

    holdout = [row for row in predictions if row.category]
    accuracy = fmean(row.category == row.predicted_category for row in holdout)
    baseline = fmean(
        row.category == class_counts.most_common(1)[0][0] for row in holdout
    )
    assert accuracy >= baseline + 0.35
    metrics = read_quality_metrics(folder)
    assert (metrics.accuracy, metrics.baseline_accuracy) == pytest.approx(
        (accuracy, baseline)
    )


def test_category_model_predicts_rare_classes_at_high_cardinality(spark, folder):
    def make_posts(**titles):
        return [{"unique_id": key, "title": title} for key, title in titles.items()]

    rare_posts = [
        {"category": f"c{n}", "title": f"about word{n} other{n}"} for n in range(5000)
    ]
    common_posts = [{"category": "travel", "title": "about the sea"}] * 20
    category.train(
        make_df(spark, rare_posts + common_posts, STORED_POST_SCHEMA), folder
    )
    unlabeled_posts = make_posts(
        a="about word4999, other4999", b="word17 other17 new", c="new", d="about"
    )
    predictions_df = category.predict(
        make_df(spark, unlabeled_posts, STORED_POST_SCHEMA), folder
    )
    assert rows(predictions_df, "unique_id", "predicted_category") == multiset(
        ("a", "c4999"), ("b", "c17"), ("c", "travel"), ("d", "travel")
    )


@pytest.mark.usefixtures("as_if_large")
def test_category_prediction_does_not_shuffle_post_category_cross_product(
    spark, folder, capsys
):
    n_posts, n_categories = 2000, 40
    title = " ".join(f"word{n}" for n in range(10))
    train_posts = [{"category": f"c{n}", "title": title} for n in range(n_categories)]
    category.train(make_df(spark, train_posts, STORED_POST_SCHEMA), folder)
    unlabeled_posts = [{"unique_id": str(n), "title": title} for n in range(n_posts)]
    predictions_df = category.predict(
        make_df(spark, unlabeled_posts, STORED_POST_SCHEMA).coalesce(1), folder
    )
    tied_prediction = ("c0", pytest.approx(1 / n_categories))
    assert [row[2:] for row in predictions_df.collect()] == [tied_prediction] * n_posts

    predictions_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert n_posts <= sum(map(float, shuffle_row_counts)) < 5 * n_posts


@pytest.mark.parametrize(
    ("per_block", "per_step"), [(2**24, 2**19), (2**24, 1), (400, 100)]
)
def test_category_scores_are_independent_of_block_size(
    spark, folder, monkeypatch, per_block, per_step
):
    """Rows sharing an ID are scored as one post, as are all rows with a null ID."""
    monkeypatch.setattr(category, "WEIGHTS_PER_BLOCK", per_block)
    monkeypatch.setattr(category, "WEIGHTS_PER_STEP", per_step)
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(60)]
    train_posts = [(label, rng.sample(vocabulary[:50], 5)) for label in "aaabbcdéZ" * 4]
    keys = [*map(str, range(150)), "7", "7", None, None]
    unlabeled_posts = [(key, rng.sample(vocabulary, rng.randrange(12))) for key in keys]

    def make_posts_df(column, posts):
        return make_df(
            spark,
            [{column: k, "title": " ".join(w)} for k, w in posts],
            STORED_POST_SCHEMA,
        )

    category.train(make_posts_df("category", train_posts), folder)
    predictions = category.predict(
        make_posts_df("unique_id", unlabeled_posts), folder
    ).collect()
    assert Counter(row.unique_id for row in predictions) == Counter(set(keys))

    class_counts = Counter(label for label, _ in train_posts)
    class_word_counts = Counter(
        (label, word) for label, title in train_posts for word in title
    )
    word_counts = Counter(word for _, title in train_posts for word in title)
    smoothing_mass = category.SMOOTHING * len(word_counts)

    def compute_likelihood(label, word):
        smoothed_count = (
            class_word_counts[label, word]
            + smoothing_mass * word_counts[word] / word_counts.total()
        )
        return smoothed_count / (5 * class_counts[label] + smoothing_mass)

    for row in predictions:
        known_words = [
            w
            for key, title in unlabeled_posts
            if key == row.unique_id
            for w in title
            if w in word_counts
        ]
        scores = {
            label: count
            * math.prod(compute_likelihood(label, word) for word in known_words)
            for label, count in class_counts.items()
            if label == "a"
            or any(class_word_counts[label, word] for word in known_words)
        }
        assert scores[row.predicted_category] / max(scores.values()) == pytest.approx(1)
        assert row.confidence == pytest.approx(
            max(scores.values()) / sum(scores.values())
        )


def test_follower_model_beats_mean_baseline(store, folder):
    predictions = train_and_predict(followers, store, folder).collect()
    assert all(1 <= row.predicted_count < math.inf for row in predictions)
    labeled_posts = [post for post in store.collect() if (post.follower_count or 0) > 0]
    mean_log_count = fmean(
        math.log(post.follower_count) for post in labeled_posts if not is_held_out(post)
    )

    holdout = [row for row in predictions if (row.follower_count or 0) > 0]
    log_mse = fmean(
        math.log(row.predicted_count / row.follower_count) ** 2 for row in holdout
    )
    baseline = fmean(
        (mean_log_count - math.log(row.follower_count)) ** 2 for row in holdout
    )
    assert math.sqrt(log_mse) <= 0.9 * math.sqrt(baseline)
    assert read_quality_metrics(folder).log_rmse == pytest.approx(math.sqrt(log_mse))


def test_download_failures_are_ranked_and_calibrated(store, folder):
    predictions = train_and_predict(downloads, store, folder).collect()
    positive_scores = [row.failure_probability for row in predictions if row.failed]
    negative_scores = [row.failure_probability for row in predictions if not row.failed]
    roc_auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert roc_auc >= 0.7
    assert fmean(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores) / len(predictions), abs=0.07
    )
    assert read_quality_metrics(folder).roc_area == pytest.approx(roc_auc)


def test_tag_suggestions_beat_popularity_baseline(store, folder):
    suggestions = defaultdict(dict)
    for unique_id, rank, tag in train_and_predict(
        tag_suggestions, store, folder
    ).collect():
        suggestions[unique_id][tag] = rank
    posts = store.collect()
    train_tag_counts = Counter(
        tag for post in posts if not is_held_out(post) for tag in parse_tags(post)
    )
    assert suggestions.keys() == {
        p.unique_id for p in posts if is_held_out(p) or not parse_tags(p)
    }
    assert all(sorted(tags.values()) == [1, 2, 3] for tags in suggestions.values())
    assert all(tags.keys() <= train_tag_counts.keys() for tags in suggestions.values())

    holdout = [post for post in posts if is_held_out(post) and parse_tags(post)]
    top_tags = dict(train_tag_counts.most_common(3))
    hit_rate = fmean(
        not parse_tags(post).isdisjoint(suggestions[post.unique_id]) for post in holdout
    )
    assert (
        hit_rate
        >= fmean(not parse_tags(post).isdisjoint(top_tags) for post in holdout) + 0.15
    )
    assert read_quality_metrics(folder).hit_rate == pytest.approx(hit_rate)


def test_unsupervised_themes_align_with_categories(spark, store, folder):
    assignments_df = themes.discover_themes(
        store.drop("category", "save_location"), folder
    )
    contingency = rows(assignments_df.join(store, "unique_id"), "theme", "category")
    assigned_themes = {theme for theme, _ in contingency}
    assert contingency.total() == store.count()
    assert len(assigned_themes) >= 8
    assert assigned_themes <= set(range(16))
    n_majority = sum(
        max(n for (t, _), n in contingency.items() if t == theme)
        for theme in assigned_themes
    )
    assert (
        n_majority >= max(rows(store, "category").values()) + 0.2 * contingency.total()
    )
    assert max(rows(assignments_df, "theme").values()) < 0.4 * contingency.total()

    summary_df = spark.read.parquet((folder / "themes").path)
    assert dict(summary_df.select("theme", "n_posts").collect()) == rows(
        assignments_df, "theme"
    )
    assert summary_df.agg(F.max(size("words"))).first()[0] == 10


@pytest.mark.parametrize("model", [category, followers, downloads])
def test_predictions_are_null_without_training_data(spark, folder, model):
    holdout_post = {
        "unique_id": "a",
        "category": "travel",
        "follower_count": 5,
        "downloaded": 1,
    }
    predictions_df = train_and_predict(
        model, make_df(spark, [holdout_post], STORED_POST_SCHEMA), folder
    )
    assert rows(predictions_df, predictions_df.columns[-1]) == multiset(None)


@pytest.mark.parametrize(
    ("model", "expected"),
    [(category, 1), (followers, 5), (downloads, 0), (tag_suggestions, "x")],
)
def test_model_trained_on_one_post_scores_post_without_text(
    spark, folder, model, expected
):
    train_post = {
        "category": "travel",
        "follower_count": 5,
        "downloaded": 1,
        "tag_list": "x",
    }
    posts = [train_post | {"unique_id": "b"}, {"unique_id": "a", "downloaded": 0}]
    (prediction,) = train_and_predict(
        model, make_df(spark, posts, STORED_POST_SCHEMA), folder
    ).collect()
    assert prediction[-1] == pytest.approx(expected)
