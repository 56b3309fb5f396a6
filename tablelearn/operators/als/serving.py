"""A factor model optimised for scoring many small batches of user-movie pairs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablelearn.operators.als.model import FactorModel
from tablelearn.operators.lookup import size_in_bytes
from tablelearn.sources.scratch import new_folder
from tablelearn.sources.tables import Table

_BUCKET_BYTES = 1 << 20
_MAX_BUCKETS = 1 << 16


class ServingModel:
    """Stores user vectors partitioned by hash bucket, so a batch reads only the buckets it needs.

    The user and movie table sizes are computed once rather than per batch.
    """

    def __init__(self, model: FactorModel):
        spark = model.users.sparkSession
        self._model = model
        self._user_bytes, self._movie_bytes = map(
            size_in_bytes, [model.users, model.movies]
        )
        self._n_buckets = min(
            _MAX_BUCKETS, max(1, math.ceil(self._user_bytes / _BUCKET_BYTES))
        )
        self._bucket = expr(f"pmod(hash(bigint(user_id)), {self._n_buckets})")
        bucketed_df = model.users.withColumn("bucket", self._bucket).repartition(
            "bucket"
        )
        self._users = Table(spark, new_folder(spark, "serving")).write(
            bucketed_df, ["bucket"]
        )

    def users_of(self, pairs: DataFrame) -> tuple[DataFrame, int]:
        """Return the buckets containing the users in ``pairs``, and their estimated byte size."""
        buckets = [
            bucket for (bucket,) in pairs.select(self._bucket).distinct().collect()
        ]
        n_bytes = self._user_bytes * len(buckets) // self._n_buckets
        return self._users.filter(col("bucket").isin(buckets)), n_bytes

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's ``score``; it is null if the user or the movie has no vector."""
        users_df, user_bytes = self.users_of(pairs)
        sizes = {"user": user_bytes, "movie": self._movie_bytes}
        return FactorModel(self._model.rank, users_df, self._model.movies).score(
            pairs, sizes
        )
