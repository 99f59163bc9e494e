"""Evaluate ML and approximate jobs against held-out data or exact results.

The same thresholds apply to a small synthetic archive with edge cases and to the largest sample dataset.
"""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from stallwatch.learning.supervised import predict_topics
from stallwatch.queries import models, places, sql, texts
from stallwatch.sources.tables import Table
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["planted", "sf0.1"])
def archive(request):
    if request.param == "planted":
        return request.getfixturevalue("planted")
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture(scope="module")
def exact(archive):
    """Run a SELECT in DuckDB, with the named statements available as CTEs."""

    def run_query(query: str, *cte_names: str):
        ctes = ", ".join(f"{name} AS ({sql.statement(name)})" for name in cte_names)
        return collect_sorted_rows(
            run_sql(archive, f"WITH {ctes} {query}" if cte_names else query)
        )

    return run_query


def test_topic_classifier_agrees_with_held_out_labels(spark, archive, exact, tmp_path):
    result = models.topic_classifier(spark, archive, str(tmp_path / "model")).toPandas()
    held_out = result[result.split == "test"]
    assert (held_out.predicted_topic == held_out.hand_topic).mean() >= 0.78
    assert result.confidence.between(0.25, 1).all()
    assert sorted(
        result[["review_id", "split", "hand_topic"]].itertuples(index=False, name=None)
    ) == exact(
        """SELECT review_id, CASE WHEN labelled_at < '2022-11-24' THEN 'train' WHEN labelled_at IS NOT NULL THEN 'test'
                                  ELSE 'unlabelled' END, hand_topic
           FROM review_texts LEFT JOIN hand_topics USING (review_id) WHERE review_id IS NOT NULL""",
        "review_texts",
        "hand_topics",
    )

    unseen_df = spark.createDataFrame(
        [("new", "The waiter was rude and the service slow")],
        ["review_id", "processed"],
    )
    assert (
        predict_topics(PipelineModel.load(str(tmp_path / "model")), unseen_df)
        .first()
        .predicted_topic
        == "service"
    )


def test_vector_topics_agree_with_unseen_manual_labels(spark, archive, exact):
    scores = texts.topic_scores_supplied_model(spark, archive).toPandas()
    [(review_count,)] = exact("SELECT count(*) FROM review_texts", "review_texts")
    assert list(scores.groupby("review_id", dropna=False).score.sum()) == pytest.approx(
        [1] * review_count
    )
    manual_labels = dict(
        exact("SELECT review_id, hand_topic FROM hand_topics", "hand_topics")
    )
    top_topics = scores[(scores["rank"] == 1) & scores.review_id.isin(manual_labels)]
    assert (top_topics.label == top_topics.review_id.map(manual_labels)).mean() >= 0.6


def test_predicted_stars_outperform_training_mean_baseline(spark, archive, exact):
    result = models.stars_from_text(spark, archive).toPandas()
    [(train_mean, held_out_count)] = exact(
        """SELECT avg(rating) FILTER (published_date < '2022-06-01'), count(*) FILTER (published_date >= '2022-06-01')
           FROM identified_reviews WHERE processed <> 'None'""",
        "identified_reviews",
    )
    rated = result[result.stars.between(1, 5)]
    assert len(result) == held_out_count and result.predicted_stars.between(1, 5).all()
    assert (
        np.linalg.norm(rated.stars - rated.predicted_stars)
        / np.linalg.norm(rated.stars - train_mean)
        <= 0.85
    )


def test_clusters_are_compact_and_stable(spark, archive, exact):
    review_ids, clusters, distances = map(
        np.array, zip(*collect_sorted_rows(models.review_clusters(spark, archive)))
    )
    vector_rows = exact(
        "FROM review_vectors WHERE review_id IS NOT NULL", "review_vectors"
    )
    vectors = {review_id: vector for review_id, vector in vector_rows if any(vector)}
    assert list(review_ids) == sorted(vectors)
    points = _normalize_vectors([vectors[review_id] for review_id in review_ids])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(review_ids)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (distances**2).sum() / ((points - points.mean(axis=0)) ** 2).sum() <= 0.65


def test_similar_places_meet_recall_threshold(spark, archive, exact):
    neighbours = collect_sorted_rows(models.approx_similar_places(spark, archive))
    embeddings = defaultdict(list)
    for place, embedding in exact(
        """SELECT place_id, embedding FROM keyword_candidates JOIN term_vectors USING (term)
           JOIN review_extract USING (review_id) WHERE place_id IS NOT NULL""",
        "keyword_candidates",
        "review_extract",
    ):
        embeddings[place].append(embedding)
    mean_embeddings = {
        place: mean
        for place, vectors in embeddings.items()
        if (mean := np.mean(vectors, axis=0)).any()
    }
    index_by_place = {place: position for position, place in enumerate(mean_embeddings)}
    similarities = _pairwise_cosine_similarities(list(mean_embeddings.values()))
    fifth_best = np.partition(similarities, -5)[:, -5]

    assert [row[:2] for row in neighbours] == [
        (place, rank) for place in sorted(mean_embeddings) for rank in range(1, 6)
    ]
    query_indices, neighbour_indices = (
        [index_by_place[row[column]] for row in neighbours] for column in (0, 2)
    )
    assert len(set(zip(query_indices, neighbour_indices))) == len(neighbours)
    assert [row[3] for row in neighbours] == pytest.approx(
        similarities[query_indices, neighbour_indices]
    )
    assert (
        similarities[query_indices, neighbour_indices]
        >= fifth_best[query_indices] - 1e-9
    ).mean() >= 0.8


def test_learned_vectors_cluster_terms_by_topic(spark, archive, exact, tmp_path):
    vector_rows = collect_sorted_rows(
        models.term_vector_training(spark, archive, str(tmp_path))
    )
    assert [row[:2] for row in vector_rows] == exact(
        "SELECT term, sum(occurrences)::BIGINT AS total FROM keyword_candidates GROUP BY term HAVING total >= 5",
        "keyword_candidates",
    )
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [
        (term, vector) for term, _, vector in vector_rows
    ]
    assert all(
        len(vector) == 32 and np.isfinite(vector).all() for _, _, vector in vector_rows
    )

    topic_by_term = dict(
        exact(
            "SELECT term, min(topic) FROM topic_lexicon GROUP BY term HAVING count(*) = 1"
        )
    )
    topics, vectors = zip(
        *(
            (topic_by_term[term], vector)
            for term, _, vector in vector_rows
            if term in topic_by_term
        )
    )
    nearest_indices = _pairwise_cosine_similarities(vectors).argmax(axis=1)
    assert (np.array(topics)[nearest_indices] == topics).mean() >= 0.7


def test_unsupervised_themes_align_with_manual_labels(spark, archive, exact):
    theme_weights = models.review_theme_discovery(spark, archive).toPandas()
    assert (
        theme_weights.groupby("review_id")
        .weight.sum()
        .between(1 - 1e-9, 1 + 1e-9)
        .all()
    )
    reviews_with_terms = exact(
        "SELECT DISTINCT review_id FROM keyword_candidates WHERE review_id NOTNULL",
        "keyword_candidates",
    )
    assert sorted(zip(theme_weights.review_id.unique())) == reviews_with_terms
    assert (
        theme_weights.leading_words.nunique() == 8
        and theme_weights.review_id.duplicated().any()
    )

    manual_labels = dict(
        exact("SELECT review_id, hand_topic FROM hand_topics", "hand_topics")
    )
    top_themes = theme_weights.loc[theme_weights.groupby("review_id").weight.idxmax()]
    counts = (
        top_themes.assign(hand=top_themes.review_id.map(manual_labels))
        .groupby(["theme", "hand"])
        .size()
        .unstack(fill_value=0)
    )
    assert counts.max(axis=1).sum() / counts.sum().max() >= 1.2


def test_recommendations_outperform_popularity_baseline(spark, archive, exact):
    train_visits = defaultdict(set)
    held_out_visits = defaultdict(set)
    recommendations = defaultdict(list)
    for reviewer, place, is_train in exact(
        """SELECT reviewer_id, place_id, published_date < '2022-08-01' FROM identified_reviews
           WHERE reviewer_id IS NOT NULL AND place_id IS NOT NULL AND published_date IS NOT NULL""",
        "identified_reviews",
    ):
        (train_visits if is_train else held_out_visits)[reviewer].add(place)
    for reviewer, _, place, score in collect_sorted_rows(
        models.place_recommendations(spark, archive)
    ):
        recommendations[reviewer].append((place, score))
    assert set(recommendations) == {
        reviewer for reviewer, visited in train_visits.items() if len(visited) >= 3
    }

    visitor_counts = Counter(
        place for visited in train_visits.values() for place in visited
    )
    popular_places = sorted(
        visitor_counts, key=lambda place: (-visitor_counts[place], place)
    )
    hits = baseline_hits = 0
    for reviewer, scored_places in recommendations.items():
        recommended, scores = zip(*scored_places)
        assert len(set(recommended) - train_visits[reviewer]) == 10 and list(
            scores
        ) == sorted(scores, reverse=True)
        baseline = [
            place
            for place in popular_places[: 10 + len(train_visits[reviewer])]
            if place not in train_visits[reviewer]
        ][:10]
        hits += not held_out_visits[reviewer].isdisjoint(recommended)
        baseline_hits += not held_out_visits[reviewer].isdisjoint(baseline)
    assert hits / baseline_hits >= 1.2


def test_forecast_outperforms_last_value_baseline(spark, archive, exact):
    result = collect_sorted_rows(models.interest_forecast(spark, archive))
    assert [row[:-1] for row in result] == exact(
        """SELECT keyword, geo, trend_date, interest, nth_value(interest, 8) OVER whole FROM settled_points
           WINDOW whole AS (PARTITION BY keyword, geo ORDER BY trend_date DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           QUALIFY count(*) OVER whole >= 42 AND row_number() OVER whole <= 7""",
        "settled_points",
    )
    interest, last_known, forecast = np.array([row[3:] for row in result]).T
    assert ((forecast >= 0) & (forecast <= 100)).all()
    assert (
        np.abs(forecast - interest).mean() / np.abs(last_known - interest).mean() <= 0.7
    )


def test_reviewer_reach_is_within_tolerance_of_exact_counts(spark, archive, exact):
    estimated_rows = collect_sorted_rows(places.approx_reviewer_reach(spark, archive))
    exact_rows = exact(
        """SELECT 2 - bit_count(grouping(city, month)), city, month, count(DISTINCT reviewer_id)
           FROM (SELECT *, date_trunc('month', published_date)::DATE AS month FROM review_entries)
           WHERE reviewer_id IS NOT NULL AND month IS NOT NULL GROUP BY ROLLUP (city, month)""",
        "review_entries",
    )
    assert [row[:3] for row in estimated_rows] == [row[:3] for row in exact_rows]
    exact_counts = np.array([row[3] for row in exact_rows])
    error = np.abs([row[3] for row in estimated_rows] - exact_counts)
    assert (error <= np.maximum(0.05 * exact_counts, 2)).all()


def test_quantile_rank_error_is_within_one_percentage_point(spark, archive, exact):
    groups = exact(
        """SELECT category_name, measure, list(value)
           FROM (SELECT category_name, length(nullif(processed, 'None')) AS length, likes_count AS likes
                 FROM identified_reviews JOIN place_extract USING (place_id))
           UNPIVOT (value FOR measure IN (length, likes)) GROUP BY ALL""",
        "identified_reviews",
        "place_extract",
    )
    values_by_group = {
        (category, measure): np.array(values) for category, measure, values in groups
    }
    estimated_rows = collect_sorted_rows(places.approx_review_quantiles(spark, archive))
    assert len(estimated_rows) == 3 * len(values_by_group)
    for category, measure, percentile, observation_count, estimate in estimated_rows:
        values = values_by_group[category, measure]
        assert observation_count == len(values) and estimate in values
        assert (
            100 * (values < estimate).mean() <= percentile + 1
            and 100 * (values <= estimate).mean() >= percentile - 1
        )


def test_frequent_terms_are_within_error_bounds(spark, archive, exact):
    exact_counts = dict(
        exact(
            "SELECT term, count(*) FROM keyword_candidates GROUP BY term",
            "keyword_candidates",
        )
    )
    total = sum(exact_counts.values())
    estimated_rows = collect_sorted_rows(texts.approx_frequent_terms(spark, archive))
    assert {term for term, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in estimated_rows
    }
    for term, estimate, reported_total in estimated_rows:
        assert reported_total == total and exact_counts[term] >= 0.001 * total >= abs(
            estimate - exact_counts[term]
        )


def _normalize_vectors(vectors) -> np.ndarray:
    return np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pairwise_cosine_similarities(vectors) -> np.ndarray:
    similarities = _normalize_vectors(vectors) @ _normalize_vectors(vectors).T
    np.fill_diagonal(similarities, -2)
    return similarities
