"""Column -> Column helpers, all built from Spark's native expressions."""

from draftwise.functions.keys import normalize_key, parse_player_id
from draftwise.functions.labels import (
    attribute_band,
    attribute_pct,
    display_tenths,
    dominant_attribute,
    player_title,
    roles_text,
)
from draftwise.functions.numeric import kda, kda_ratio, python_round, win_flag
from draftwise.functions.scoring import (
    DEFAULT_WEIGHTS,
    FEATURES,
    difficulty_fit,
    distance,
    hybrid_score,
    popularity,
    similarity,
)
from draftwise.functions.text import icon_url, join_tags, splash_url, split_tags

__all__ = [
    "DEFAULT_WEIGHTS",
    "FEATURES",
    "attribute_band",
    "attribute_pct",
    "difficulty_fit",
    "display_tenths",
    "distance",
    "dominant_attribute",
    "hybrid_score",
    "icon_url",
    "join_tags",
    "kda",
    "kda_ratio",
    "normalize_key",
    "parse_player_id",
    "player_title",
    "popularity",
    "python_round",
    "roles_text",
    "similarity",
    "splash_url",
    "split_tags",
    "win_flag",
]

