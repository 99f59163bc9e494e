"""Job configuration. The defaults track chicken rice during the 2022 chicken export ban."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Any

# A search is a list of phrase groups. A text matches if it contains at least one phrase from every group.
Search = Sequence[Sequence[str]]

# The tracked dish, the export ban's start date, the local time zone and the review topic labels.
DISH = "chicken rice"
EVENT_START = date(2022, 6, 1)
LOCAL_ZONE = "Asia/Singapore"
TOPIC_LABELS = ("price", "portion", "taste", "service")


@dataclass(frozen=True)
class ReviewSettings:
    """Settings for the jobs that build the place and review tables.

    See `process_reviews` for `zone` and `keep_tail`, and `select_mmr_terms` for the two keyword settings.
    See `entry_precedence_order` for `null_count_wins` and `place_visits` for `postal_code_as_text`; rebuild
    the tables after changing either.
    """

    dish: str = DISH
    zone: str = LOCAL_ZONE
    keep_tail: bool = False
    labels: Sequence[str] = TOPIC_LABELS
    keywords_per_review: int = 5
    keyword_diversity: float = 0.5
    null_count_wins: bool = False
    postal_code_as_text: bool = False


@dataclass(frozen=True)
class FeedSettings:
    """Settings for the search-interest, news and video sheets.

    The defaults are the two countries involved in the ban, related search queries, and the channels covering it.
    """

    keyword: str = DISH
    regions: Sequence[str] = ("SG", "MY")
    start: date = EVENT_START
    news_search: Search = (("malaysia chicken",), ("export",))
    video_search: Search = (("chicken",), ("ban", "export", "price"))
    channels: Sequence[str] = (
        "watch-1",
        "watch-2",
        "watch-3",
        "watch-4",
        "watch-5",
        "watch-6",
    )
    videos_per_channel: int = 50
    stamp_zone: str = LOCAL_ZONE
    stamp_format: str = "%Y-%m-%d %H:%M:%S"


@dataclass(frozen=True)
class ModelSettings:
    """Pretrained models to use instead of the word lookup tables: two ONNX folders and a spaCy model name."""

    entailment_model: str | None = None
    sentence_encoder: str | None = None
    lemmatiser: str = "en_core_web_lg"


@dataclass(frozen=True)
class Settings:
    """Top-level settings. Each field maps to a section of the TOML file."""

    reviews: ReviewSettings = ReviewSettings()
    feeds: FeedSettings = FeedSettings()
    models: ModelSettings = ModelSettings()

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load a TOML file, using defaults for omitted values. Raises ValueError for an unknown section or key."""
        section_classes = {
            "reviews": ReviewSettings,
            "feeds": FeedSettings,
            "models": ModelSettings,
        }
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            return cls(
                **{
                    name: section_classes[name](**_lists_to_tuples(values))
                    for name, values in sections.items()
                }
            )
        except (KeyError, TypeError) as error:
            raise ValueError(f"unknown setting in {path}: {error}") from error


def _lists_to_tuples(value: Any) -> Any:
    """Recursively convert lists in parsed TOML to tuples to match the defaults."""
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
