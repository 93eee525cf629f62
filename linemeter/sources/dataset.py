"""Access to a directory of archived topics and customer tables stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linemeter.sources.topics import ArchivedTopic

SUBSCRIBER_SCHEMA = (
    "customer_key STRING, full_name STRING, age INT, area_code STRING, plan_code STRING, "
    "call_quota INT, joined_on DATE"
)
ROSTER_LINE_SCHEMA = (
    "file_id BIGINT, line_no BIGINT, delivered_at TIMESTAMP, line_text STRING"
)
AVERAGE_SCHEMA = "avg_value DOUBLE"


@dataclass(frozen=True)
class Dataset:
    """The operator's input data. Each table is a Parquet file or a directory of Parquet files."""

    spark: SparkSession
    folder: str

    @property
    def calls(self) -> ArchivedTopic:
        """Usage reports: ``calls[;switch;ticket[;note]]``, keyed by customer."""
        return ArchivedTopic(self.spark, self._path("calls_topic"))

    @property
    def charges(self) -> ArchivedTopic:
        """Charges: ``charge[;switch;ticket[;note]]``, with the usage report's key and timestamp."""
        return ArchivedTopic(self.spark, self._path("charge_topic"))

    @property
    def churn(self) -> ArchivedTopic:
        """Churn flags: ``True`` for a churned customer, ``False`` for a retained one."""
        return ArchivedTopic(self.spark, self._path("churn_topic"))

    @property
    def partner_calls(self) -> ArchivedTopic:
        """Additional usage reports from a partner network, published to a separate broker."""
        return ArchivedTopic(self.spark, self._path("partner_calls_topic"))

    @property
    def partner_charges(self) -> ArchivedTopic:
        """Charges for the partner network's usage reports."""
        return ArchivedTopic(self.spark, self._path("partner_charge_topic"))

    @property
    def topics(self) -> tuple[ArchivedTopic, ArchivedTopic, ArchivedTopic]:
        """The calls, charge and churn topics, in the argument order that functions expect."""
        return self.calls, self.charges, self.churn

    def messages(self) -> list[DataFrame]:
        """Read each of the three ``topics`` into a batch DataFrame."""
        return [topic.read() for topic in self.topics]

    @property
    def subscribers(self) -> DataFrame:
        """The customer master table. May contain duplicate rows for a customer."""
        return self._read("subscribers", SUBSCRIBER_SCHEMA)

    @property
    def roster_lines(self) -> DataFrame:
        """The raw lines of delivered customer files."""
        return self._read("roster_lines", ROSTER_LINE_SCHEMA)

    @property
    def stored_average(self) -> DataFrame:
        """The baseline mean charge from an earlier period, normally a single row."""
        return self._read("stored_average", AVERAGE_SCHEMA)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
