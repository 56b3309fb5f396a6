"""A fitted factor model, stored as DataFrames of user and movie vectors."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tablelearn.functions.numeric import dot, vector_elements
from tablelearn.operators.lookup import join_lookup
from tablelearn.sources.models import ModelFolder

_MODEL_KIND = "factors"


@dataclass(frozen=True)
class FactorModel:
    """``users`` and ``movies`` each have an id, ``n_ratings`` and ``factors`` of size ``rank``."""

    rank: int
    users: DataFrame
    movies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the current model from a model folder."""
        saved = ModelFolder(spark, path, _MODEL_KIND).load()
        return cls(**saved.parameters, **saved.tables)

    @staticmethod
    def check_target(spark: SparkSession, path: str) -> None:
        """Fail fast, before a long fit, if ``save`` would reject the path."""
        ModelFolder(spark, path, _MODEL_KIND).check_target()

    def save(self, path: str) -> None:
        """Save this as the current model in a folder, which must contain only factor models."""
        folder = ModelFolder(self.users.sparkSession, path, _MODEL_KIND)
        folder.save({"rank": self.rank}, users=self.users, movies=self.movies)

    def vectors(self) -> DataFrame:
        """Union users and movies into ``side``, ``entity_id``, ``n_ratings`` and ``factors``."""
        users_df, movies_df = (
            df.selectExpr(
                f"'{side}' AS side", f"{side}_id AS entity_id", "n_ratings", "factors"
            )
            for side, df in [("user", self.users), ("movie", self.movies)]
        )
        return users_df.unionByName(movies_df)

    def score(
        self, pairs: DataFrame, sizes: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Add each pair's ``score``; it is null if the user or the movie has no vector.

        Pass the byte sizes of the ``user`` and ``movie`` tables in ``sizes`` to skip measuring them.
        """
        joined_df = pairs
        # Join users first: that join may shuffle, so run it while the rows are still narrow.
        for side, df in [("user", self.users), ("movie", self.movies)]:
            factors_df = df.selectExpr(f"{side}_id", f"factors AS {side}_factors")
            joined_df = join_lookup(
                joined_df, factors_df, f"{side}_id", "left", (sizes or {}).get(side)
            )
        score_sql = dot(
            vector_elements("user_factors", self.rank),
            vector_elements("movie_factors", self.rank),
        )
        return joined_df.selectExpr("*", f"{score_sql} AS score").select(
            *pairs.columns, "score"
        )
