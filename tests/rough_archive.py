"""A small archive in which every column holds the edge cases that the table contracts allow.

All content is synthetic, including the malformed files. Values are sampled from short lists, so ids,
timestamps and counts often tie, and the rows are skewed towards one place, one author and one headline.
"""

import json
import random
from datetime import date, datetime, timedelta

WORDS = (
    "chicken rice price prices portion portions taste service cheap big tender slow frozen shortage friendly fast "
    "expensive small café 鸡饭 the and zero twin twins"
).split()
LEMMAS = {"prices": "price", "portions": "portion", "price": "cost"}
EDGE_CASE_TEXTS = (
    None,
    "",
    "None",
    "none",
    "the and",
    "zero",
    "unheardof words",
    "chicken-rice, rice with chicken, chicken rice",
    "CHICKEN RICE sold out, laksa and satay",
    "(Translated by Engine) Good",
    "(Translated by Engine) chicken rice",
    "(Transit was easy)",
    "(Translated by Engine) \n\n(Original)\nchicken rice",
    "(Tran🍗lated by Engine) cheap 🍗\n\n(Original) big\n\n(Original) slow",
    "café isn't_cheap x ①② 鸡饭",
    "$4.5 or S$3.999 or $0.99, $50, $50.01, $007 and $",
    "$1234567 $5",
    "nul\0byte price\u2028cheap 𠜎𠜱 $٣ $3",
    "$ 5 $5.",
    "cheap " * 3000 + "chicken rice",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "3 weeks ago",
    "2022-02-30T10:00:00Z",
    "2022-06-01T24:00:00Z",
    "2022-06-01T10:00:00+08:00",
    "2022-06-01T10:00:00.12Z",
    "2022-06-01T10:00:00Z\n",
    "2022-06-01T00:00:00Z",
    "2022-05-31T23:59:59.999Z",
    "2022-03-13T02:30:00Z",
    "2022-11-06T01:30:00Z",
    "1969-12-31T23:59:59.500Z",
    "1582-10-10T00:00:00Z",
    "1981-12-31T23:15:00Z",
    "2032-10-09T12:50:41.177Z",
)
TITLES = (
    None,
    "",
    "  ",
    "Chicken Price Club",
    "RICE and Chicken",
    " rice and chicken ",
    "Noodles",
    "Duck Rice",
    "鸡饭",
)
EDGE_CASE_COORDINATES = (
    (0.0, 0.0),
    (-0.0, 0.0005),
    (0.0, 0.0005),
    (None, 103.8),
    (float("nan"), 103.8),
    (103.8, 1.3),
    (90.0, 10.0),
    (89.9995, -170.0),
    (5.0, 179.9996),
    (5.0, -179.9997),
    (1.3, 103.8),
)
HEADLINES = (
    None,
    "",
    " ",
    "Malaysia chicken",
    "Fuel price",
    *["Malaysia chicken export ban"] * 3,
    " MALAYSIA CHICKEN EXPORT BAN ",
    'Malaysia chicken export: "no", says\r\nminister \\',
    "Malaysia chicken export ～",
    "Malaysia chicken export 🐔",
)
EDGE_CASE_CELL_VALUES = (
    None,
    "",
    " padded ",
    "NULL",
    "\\N",
    "007",
    "=A1",
    'say "so"',
    "two\nlines",
    "return\r",
    "ends with \\",
    "#1",
    "重要",
)
EDGE_CASE_JSON_VALUES = (
    None,
    True,
    "true",
    "five",
    "12",
    "-4.5",
    "1,204",
    " 7",
    "",
    4.5,
    17.0,
    10**20 + 1,
    1e30,
    [],
    {},
    42,
)
EDGE_CASE_BODIES = (
    "",
    " \r\n\t",
    "[]",
    '[[], null, 1, "a", [{"placeId": "P1"}]] 7 {}{}',
    '{"PlaceId": "P1", "reviews": {"stars": 1}, "location": [1]}',
    "<html>429</html>",
    '{"placeId": "P1"} {"placeId": "P',
    '{"placeId": "P1",}',
    "[1, 2,]",
    "[1 2]",
    "{}, {}",
    '{"reviewsCount": NaN}',
    '﻿{"placeId": "P1"}',
    '{"title": "line\nbreak"}',
)
EDGE_CASE_FILE_NAMES = (
    "a.JSON",
    "a.json.gz",
    "a.json.tmp",
    "",
    ".json",
    "_a b/%41*[é]:.json",
    "鸡饭" * 30 + ".json",
)


class EdgeCaseRowGenerator(random.Random):
    """Generates random edge-case rows for every table."""

    def tables(self) -> dict[str, list[dict]]:
        shared_vector = [1.0, 2.0, *[0.5] * 30]
        fixed_vectors = {
            "zero": [0.0] * 32,
            "twin": shared_vector,
            "twins": shared_vector,
        }
        return {
            "place_docs": self.landed("crawl_id", "crawled_at", self.place, 260),
            "crawl_files": self.crawl_files(),
            "topic_labels": [self.label() for _ in range(300)],
            "trend_polls": self.landed("poll_id", "polled_at", self.trend_poll, 50),
            "news_polls": self.landed("poll_id", "polled_at", self.news_poll, 60),
            "video_polls": self.landed("poll_id", "polled_at", self.video_poll, 40),
            "news_sheet": [self.sheet_row(100 - index) for index in range(60)],
            "topic_lexicon": [
                {
                    "topic": topic,
                    "term": term,
                    "weight": self.one(-0.5, 0.1, 0.2, 0.3, 1.0),
                }
                for topic in ("price", "portion", "taste", "service", "other")
                for term in self.sample(WORDS, 5)
            ],
            "stop_words": [{"term": "the"}, {"term": "and"}, {"term": "taste"}],
            "lemma_forms": [
                {"form": form, "lemma": lemma} for form, lemma in LEMMAS.items()
            ],
            "term_vectors": [
                {
                    "term": term,
                    "embedding": fixed_vectors.get(term)
                    or [self.gauss() for _ in range(32)],
                }
                for term in WORDS
                if term != "service"
            ],
        }

    def one(self, *options):
        return self.choice(options)

    def some(self, make_item, max_items: int = 8) -> list | None:
        items = [
            make_item() if self.random() < 0.95 else None
            for _ in range(self.randint(1, max_items))
        ]
        return self.one(None, [], *[items] * 8)

    def name(self, prefix: str, cardinality: int) -> str | None:
        edge_case_id = self.one(f"{prefix.lower()}0", "", "～", "🍗")
        return self.one(
            None,
            edge_case_id,
            *[f"{prefix}0"] * 4,
            *[f"{prefix}{self.randrange(cardinality)}"] * 8,
        )

    def moment(self) -> datetime:
        day = datetime(2022, *self.one((6, 1), (8, 10), (8, 11), (11, 6)))
        return day + timedelta(
            hours=self.one(0, 1, 2, 23),
            microseconds=self.one(0, 0, 1, 999_999, 1_500_000),
        )

    def written_time(self) -> str | None:
        day = datetime(2022, 6, 1) + timedelta(
            days=self.one(-120, -89, -31, 0, 1, 2, 7, 9)
        )
        timestamp = day + timedelta(minutes=15 * self.randrange(12))
        return self.one(
            self.one(*EDGE_CASE_TIMESTAMPS),
            *[f"{timestamp.isoformat()}{self.one('', '', '.001')}Z"] * 3,
        )

    def landed(
        self, id_col: str, timestamp_col: str, make_row, count: int
    ) -> list[dict]:
        rows = [
            {id_col: index - 3, timestamp_col: self.moment(), **make_row()}
            for index in range(count)
        ]
        rows += self.choices(rows, k=count // 8)
        self.shuffle(rows)
        return rows

    def review(self) -> dict:
        return {
            "review_id": self.name("R", 600),
            "published_at_date": self.written_time(),
            "stars": self.one(None, 0, 10, 2**63 - 1, 1, 2, 3, 4, 5, 5),
            "text": self.one(
                self.one(*EDGE_CASE_TEXTS),
                " ".join(self.choices(WORDS, k=self.randrange(12))),
            ),
            "likes_count": self.one(None, -1, 0, 3),
            "reviewer_id": self.name("U", 40),
            "is_local_guide": self.one(None, True, False),
            "reviewer_number_of_reviews": self.one(None, None, -1, 9, 10, 99, 100),
        }

    def place(self) -> dict:
        nearby_coords = (1.3 + self.random() / 90, 103.8 + self.random() / 90)
        return {
            "place_id": self.name("P", 120),
            "title": self.one(*TITLES),
            "category_name": self.one(None, "", "X", "X", "x"),
            **{
                name: self.one(None, "", "X", "X", "x")
                for name in ("city", "country_code", "neighborhood")
            },
            **{
                name: self.one(None, *["1 Road"] * 9)
                for name in ("address", "located_in", "street", "url")
            },
            "postal_code": self.one(
                None, "", "069184", " 69184 ", "S069184", "-1", "9" * 19, "١٢٣", "12\n"
            ),
            "location": self.one(
                None,
                *[
                    dict(
                        zip(
                            ("lat", "lng"),
                            self.one(nearby_coords, self.one(*EDGE_CASE_COORDINATES)),
                        )
                    )
                ]
                * 9,
            ),
            "phone": self.one(
                None,
                " ",
                "12 3456",
                f"+65 6000 {self.randrange(30)}",
                f"65-6000 {self.randrange(30)}",
            ),
            "reviews_count": self.one(None, -(2**63), -1, 0, 2, 50),
            "reviews": self.some(self.review),
        }

    def label(self) -> dict:
        return {
            "review_id": f"R{self.randrange(400)}",
            "topic": self.one(
                None, "other", "price", " Portion ", "TASTE", "service", "\tprice"
            ),
            "rater": self.one(None, "A", "B", "C"),
            "labelled_at": datetime(2022, 11, self.one(22, 23, 24)),
        }

    def trend_poll(self) -> dict:
        def make_point(day_offset: int) -> dict | None:
            trend_date = self.one(
                None, *[date(2022, 5, 25) + timedelta(day_offset)] * 20
            )
            interest = self.one(None, 0, 0, 0, 10, 10, 20, 100)
            is_partial = self.one(None, True, *[False] * 9)
            return self.one(
                None,
                *[
                    {
                        "trend_date": trend_date,
                        "interest": interest,
                        "is_partial": is_partial,
                    }
                ]
                * 20,
            )

        points = [
            make_point(day_offset)
            for day_offset in [*range(85), *self.sample(range(85), 9)]
        ]
        return {
            "keyword": self.one("chicken rice", "chicken rice", "Chicken Rice"),
            "geo": self.one("SG", "MY", ""),
            "points": self.one(None, [], [None], *[points] * 12),
        }

    def story(self) -> dict:
        return {
            "title": self.one(*HEADLINES),
            "description": self.one(None, "", "export", "price"),
            "published_at": self.written_time(),
        }

    def article(self) -> dict:
        source = self.one(
            None, *({"name": name} for name in (None, "", "A", "A", "a", "B"))
        )
        return {
            **self.story(),
            "source": source,
            "author": self.one(*EDGE_CASE_CELL_VALUES),
            "url": self.name("N", 30),
            "content": self.one(*EDGE_CASE_CELL_VALUES),
        }

    def news_poll(self) -> dict:
        return {"status": "ok", "articles": self.some(self.article)}

    def sheet_row(self, row_no: int) -> dict:
        return {
            **self.article(),
            "row_no": row_no,
            "source": self.one(None, "", "A", "a"),
            "note": self.one(*EDGE_CASE_CELL_VALUES),
        }

    def video_poll(self) -> dict:
        def make_item() -> dict:
            channel_id = self.one(None, "other", "watch-2", *["watch-1"] * 5)
            snippet = {
                **self.story(),
                "channel_id": channel_id,
                "channel_title": self.one(*EDGE_CASE_CELL_VALUES),
            }
            resource_id = {
                "kind": self.one(None, "Video", "playlist", *["video"] * 12),
                "video_id": self.name("V", 900),
            }
            return {
                "id": self.one(None, *[resource_id] * 15),
                "snippet": self.one(None, *[snippet] * 15),
            }

        return {
            "channel_id": f"watch-{self.randrange(8)}",
            "result_items": self.some(make_item, self.one(5, 400)),
        }

    def as_json(self, value):
        """Convert keys to camelCase, randomly dropping keys and injecting values of the wrong type."""
        if self.random() < 0.08:
            return self.one(*EDGE_CASE_JSON_VALUES)
        if isinstance(value, dict):
            sampled_keys = [key for key in value if self.random() < 0.95]
            return {
                key[0] + key.title().replace("_", "")[1:]: self.as_json(value[key])
                for key in sampled_keys
            }
        if isinstance(value, list):
            return [self.as_json(item) for item in value]
        return value if value == value else None

    def crawl_files(self) -> list[dict]:
        def make_body() -> str:
            documents = [self.as_json(self.place()) for _ in range(self.randint(1, 4))]
            json_options = {
                "indent": self.one(None, 2),
                "ensure_ascii": self.one(True, False),
            }
            concatenated = self.one("", "\n", "\r\n").join(
                json.dumps(document, **json_options) for document in documents
            )
            return self.one(json.dumps(documents, **json_options), concatenated)

        files = [
            ("same.json", text)
            for text in (*EDGE_CASE_BODIES, *(make_body() for _ in range(30)))
        ]
        files += [(name, make_body()) for name in EDGE_CASE_FILE_NAMES]
        return [
            {
                "file_id": index - 2,
                "file_name": name,
                "landed_at": self.moment(),
                "body": text,
            }
            for index, (name, text) in enumerate(files)
        ]
