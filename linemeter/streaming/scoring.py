"""Score streaming usage data with a saved churn model."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linemeter.defaults import CUTOVER
from linemeter.functions.periods import timestamp_literal
from linemeter.models.churn import score_usage
from linemeter.operators.customers import mean_usage
from linemeter.sources.topics import Topic
from linemeter.storage.parquet import ParquetTable
from linemeter.streaming.runner import LARGE_STATE_CONF, Run, write_batches


@dataclass(frozen=True)
class ChurnScoring:
    """Maintains each customer's churn probability, based on their mean calls and charge.

    Only messages timestamped at or after ``since`` are used. ``model_path`` points to a model saved
    by ``train_usage_model``, which is loaded when the job starts.
    """

    calls: Topic
    charges: Topic
    model_path: str
    folder: str
    since: datetime = CUTOVER

    @property
    def table(self) -> ParquetTable:
        """The table of churn scores, upserted as they change."""
        schema = "customer STRING, avg_calls DOUBLE, avg_charge DOUBLE, churn_probability DOUBLE"
        return ParquetTable(self.calls.spark, self.folder, schema, key=("customer",))

    def start(self, run: Run) -> StreamingQuery:
        """Start or resume the job."""
        model = PipelineModel.load(self.model_path)
        is_live = F.col("msg_ts") >= timestamp_literal(self.since)
        usage = mean_usage(
            self.calls.stream().where(is_live), self.charges.stream().where(is_live)
        )

        def upsert_scores(batch_df: DataFrame, batch_id: int) -> None:
            self.table.write_batch(score_usage(model, batch_df), batch_id)

        return write_batches(
            usage, upsert_scores, run, [self.table], "update", LARGE_STATE_CONF
        )

    def result(self) -> DataFrame:
        """Return one row per customer with both calls and a charge."""
        return self.table.read()
