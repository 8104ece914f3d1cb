"""One current row per sales line, kept from the order topic.

A producer that restarts sends lines again. Each micro-batch is reduced to the newest
message of each line and appended to a log; the newest row of a line in the log counts.
So a resend never doubles a line, late messages don't undo newer ones, and a micro-batch
delivered twice replaces its own rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.json_codec import decode_messages
from pulseboard.operators.gender import with_gender
from pulseboard.plans.facts import with_order_date
from pulseboard.schemas import ORDER_VALUE_COLUMNS, SALES_MESSAGE_FIELDS
from pulseboard.streaming.sinks import ChangelogWriter

#: What tells which of two messages is newer.
SENT = ("msg_time", "msg_offset", "msg_partition")
COLUMNS = ["row_id", "msg_offset", *ORDER_VALUE_COLUMNS, "gender_predicted", "parsed_date"]


def order_lines_from_messages(messages: DataFrame, first_names: DataFrame) -> DataFrame:
    """The enriched sales line of each message that names its row number; others are left out."""
    decoded = decode_messages(messages, [*SALES_MESSAGE_FIELDS, ("Row ID", "row_id", "bigint")], SENT)
    lines = with_order_date(with_gender(decoded.where(F.col("row_id").isNotNull()), first_names))
    return lines.select(*COLUMNS, *[x for x in SENT if x not in COLUMNS])


def newest_lines(lines: DataFrame) -> DataFrame:
    """For each row_id, the whole row of its newest message."""
    values = [x for x in lines.columns if x != "row_id"]
    return lines.groupBy("row_id").agg(F.max_by(F.struct(*values), F.struct(*SENT)).alias("_v")).select("row_id", "_v.*")


@dataclass
class CurrentLines:
    """The table of current sales lines in a folder: a sink for micro-batches, readable at any time."""

    target: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ChangelogWriter(self.target)(newest_lines(batch), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return newest_lines(spark.read.parquet(self.target).drop("batch_id")).select(*COLUMNS)
