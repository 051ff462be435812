"""Configuration for the rating study."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

# Study defaults: the holdout fraction and seeds for the two splits, the final model's
# regularization parameter and its search grid, the maximum rating counts for "light" (low-activity)
# users and movies, and an override for the one movie whose title has the wrong release year.
HOLDOUT_FRACTION = 0.1
VALIDATION_SEED = 1
TEST_SEED = 125
DEFAULT_LAMBDA = 5.0
LAMBDA_GRID = tuple(step / 2 for step in range(21))
LIGHT_USER_MAX_RATINGS = 141
LIGHT_MOVIE_MAX_RATINGS = 565
YEAR_OVERRIDES = MappingProxyType({889: 1994})

# The rating scale, in half-star steps.
MIN_RATING = 0.5
MAX_RATING = 5.0
MID_RATING = (MIN_RATING + MAX_RATING) / 2


@dataclass(frozen=True)
class StudySettings:
    """Parameters that, together with the input data, fully determine a study job's output."""

    holdout_share: float = HOLDOUT_FRACTION
    validation_seed: int = VALIDATION_SEED
    test_seed: int = TEST_SEED
    lam: float = DEFAULT_LAMBDA
    lam_grid: tuple[float, ...] = LAMBDA_GRID
    light_user_max: int = LIGHT_USER_MAX_RATINGS
    light_movie_max: int = LIGHT_MOVIE_MAX_RATINGS
    year_overrides: Mapping[int, int] = field(default_factory=YEAR_OVERRIDES.copy)


DEFAULT_STUDY_SETTINGS = StudySettings()
