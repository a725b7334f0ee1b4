"""Streaming job that maintains the top ranks of every leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from storyhour.operators.leaderboard import add_eligibility_to_ranks, get_top_ranks
from storyhour.operators.staging import IS_CHECKOUT
from storyhour.plans.score_refresh import IncrementalScoreStore
from storyhour.sources import schemas
from storyhour.sources.tables import PublishedTable
from storyhour.streaming.job import StreamJob


class LiveLeaderboard(StreamJob):
    """Recompute the scores affected by each batch, then publish the top ``size`` ranks.

    Only the affected months are re-ranked. Eligibility is re-evaluated for the leaders of all
    months, because a newly scored month can change whether a child may win in the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        children: DataFrame,
        honorees: DataFrame,
        size: int = 10,
    ) -> None:
        super().__init__(spark, folder)
        self.honorees = honorees
        self.size = size
        self.keeper = IncrementalScoreStore(spark, folder, children)
        self.leaderboard = PublishedTable(
            spark, f"{folder}/leaderboard", schemas.MONTHLY_RANKINGS
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return source.filter(IS_CHECKOUT)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.keeper.take_in(
            batch, batch_id, lambda months: self._publish(months, batch_id)
        )

    def _publish(self, months: list[str], batch_id: int) -> None:
        unchanged_ranks = self.leaderboard.read().filter(
            ~expr("string(score_month)").isin(months)
        )
        updated_ranks = get_top_ranks(
            self.keeper.scores.read(months), self.honorees, self.size
        )
        ranks = updated_ranks.unionByName(unchanged_ranks.drop("repeat_eligible"))
        with_eligibility = add_eligibility_to_ranks(
            ranks, self.keeper.scores.read(), self.honorees
        )
        self.leaderboard.publish(with_eligibility, batch_id)
