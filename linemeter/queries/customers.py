"""Customer reports and subscriber table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from linemeter.plans import customers, mistyped, roster, sketches
from linemeter.queries.one_off import OneOffRun
from linemeter.sources.dataset import Dataset
from linemeter.storage.parquet import ParquetTable


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one profile per customer from the three topics and the subscriber table."""
    ctx = OneOffRun(spark, data_dir, "customer_profile")
    data = ctx.data
    table = ParquetTable(spark, ctx.output, customers.PROFILE_SCHEMA)
    table.replace(customers.build_customer_profiles(*data.messages(), data.subscribers))
    return table.read()


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys with no match in the subscriber table.

    Their usage cannot be billed to a plan; often the key is just padded or lowercased.
    """
    data = Dataset(spark, data_dir)
    return customers.find_unknown_senders(*data.messages(), data.subscribers)


def match_mistyped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unknown message key to a subscriber within an edit distance of two.

    The proposed corrections are stored for review; messages are not modified.
    """
    ctx = OneOffRun(spark, data_dir, "match_mistyped_keys")
    data = ctx.data
    table = ParquetTable(spark, ctx.output, mistyped.PROPOSAL_SCHEMA)
    topics = [*data.messages(), data.partner_calls.read(), data.partner_charges.read()]
    table.replace(mistyped.propose_key_corrections(topics, data.subscribers))
    return table.read()


def silent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who are not marked as churned but have had no usage for 30 days.

    They have probably churned without it being recorded in the churn topic.
    """
    data = Dataset(spark, data_dir)
    return customers.find_inactive_subscribers(
        data.calls.read(), data.churn.read(), data.subscribers
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per day, per month and overall from stored daily sketches."""
    ctx = OneOffRun(spark, data_dir, "approx_active_customers")
    table = ParquetTable(spark, ctx.output, sketches.DAILY_SKETCH_SCHEMA)
    table.replace(sketches.daily_customer_sketches(ctx.data.calls.read()))
    return sketches.active_customers(table.read())


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers that send at least 0.2% of the messages in the calls topic.

    These accounts skew any metric that counts messages rather than customers.
    """
    return sketches.find_heavy_senders(Dataset(spark, data_dir).calls.read())


def load_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming roster files into a table and quarantine invalid lines."""
    ctx = OneOffRun(spark, data_dir, "load_roster_files")
    return roster.load_roster(ctx.data.roster_lines, ctx.output)


def merge_roster_into_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest valid roster record into a copy of the subscriber table."""
    ctx = OneOffRun(spark, data_dir, "merge_roster_into_subscribers")
    return roster.merge_roster(ctx.data.subscribers, ctx.data.roster_lines, ctx.output)
