"""The edge-case archive, extended with synthetic rows containing patterns a model should learn.

Each synthetic review has one topic and one sentiment, its author mostly reviews places in one district,
and each synthetic search trend series peaks at weekends.
"""

import random
from datetime import date, datetime, timedelta

from tests.builders import make_document, review
from tests.rough_archive import EdgeCaseRowGenerator

TOPIC_WORDS = {
    "price": "bargain dollars costly value overpriced budget".split(),
    "portion": "generous huge tiny filling plenty meagre".split(),
    "taste": "fragrant juicy bland savoury salty delicious".split(),
    "service": "waiter rude queue polite staff attentive".split(),
}
SENTIMENT_WORDS = {1: "awful terrible avoid".split(), 5: "great lovely superb".split()}
DISTRICTS = 10
PLACES_PER_DISTRICT = 15
AUTHORS = 300


class SyntheticRowGenerator(random.Random):
    """Generates rows for every table, combining edge cases with learnable patterns."""

    def tables(self) -> dict[str, list[dict]]:
        tables = EdgeCaseRowGenerator(2).tables()
        for i in range(10 * AUTHORS):
            topic = self.choice(list(TOPIC_WORDS))
            tables["place_docs"].append(self.visit(i, topic))
            if i % 3 == 0:
                labelled_at = datetime(2022, 11, self.randint(20, 25))
                tables["topic_labels"].append(
                    {"review_id": f"N{i}", "topic": topic, "labelled_at": labelled_at}
                )
        tables["trend_polls"] += [self.weekly_series(i) for i in range(40)]
        tables["topic_lexicon"] = [
            {"topic": topic, "term": word, "weight": 1.0}
            for topic, words in TOPIC_WORDS.items()
            for word in words
        ]
        vectors = {row["term"]: row["embedding"] for row in tables["term_vectors"]}
        word_groups = [
            *([topic, *words] for topic, words in TOPIC_WORDS.items()),
            *SENTIMENT_WORDS.values(),
        ]
        for axis, words in enumerate(word_groups):
            vectors |= {
                word: [self.gauss(index == axis, 0.1) for index in range(32)]
                for word in words
            }
        tables["term_vectors"] = [
            {"term": term, "embedding": embedding}
            for term, embedding in vectors.items()
        ]
        return tables

    def visit(self, index: int, topic: str) -> dict:
        author = index % AUTHORS
        stars = self.choice(list(SENTIMENT_WORDS))
        district = (
            author % DISTRICTS if self.random() < 0.9 else self.randrange(DISTRICTS)
        )
        text = " ".join(
            [
                *self.sample(TOPIC_WORDS[topic], 4),
                "and",
                self.choice(SENTIMENT_WORDS[stars]),
            ]
        )
        published_at = f"2022-{self.randint(1, 10):02}-15T12:00:00Z"
        entry = review(
            f"N{index}",
            text,
            stars=stars,
            reviewer_id=f"A{author}",
            published_at_date=published_at,
        )
        return make_document(
            1000 + index, f"D{district}-{self.randrange(PLACES_PER_DISTRICT)}", entry
        )

    def weekly_series(self, index: int) -> dict:
        days = (date(2022, 6, 1) + timedelta(offset) for offset in range(70))
        points = [
            {
                "trend_date": day,
                "interest": index + 40 * (day.weekday() >= 5) + self.randrange(5),
            }
            for day in days
        ]
        request = {
            "poll_id": 1000 + index,
            "polled_at": datetime(2022, 9, 1),
            "keyword": f"dish {index}",
        }
        return {**request, "geo": "SG", "points": points}
