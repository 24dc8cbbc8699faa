"""Streaming ingest of raw conversation lines into the multi-turn dataset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptkiln.operators.conversations import parse_chat_lines
from promptkiln.plans.recipes import multiturn_rows
from promptkiln.plans.store import DeltaTable
from promptkiln.schema import SOURCE_SCHEMAS, TURNS
from promptkiln.sources.files import new_files

CHAT_ROWS = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("prompt_id", T.LongType()),
    T.StructField("prompt", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()), T.StructField("messages", TURNS),
])
QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("line", T.StringType()),
])


@dataclass
class ChatSink:
    root: str

    @property
    def rows(self) -> DeltaTable:
        return DeltaTable(f"{self.root}/PT0128_CoSafe", CHAT_ROWS)

    @property
    def quarantine(self) -> DeltaTable:
        return DeltaTable(f"{self.root}/quarantine", QUARANTINE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_chat_lines(batch).persist()  # parsing is the costly step, and both tables need it
        try:
            self.quarantine.write(parsed.where(F.col("status") != "ok")
                                  .select("line_id", "file_path", "line_no", "status", "line"), batch_id)
            self.rows.write(multiturn_rows(parsed), batch_id)
        finally:
            parsed.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows.read(spark)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return self.quarantine.read(spark)


def stream_chat_ingest(spark: SparkSession, landing_dir: str, root: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> ChatSink:
    """Parse conversation lines as files land: usable lines become multi-turn prompt
    rows appended to the dataset, the rest go to the quarantine table."""
    reader = new_files(spark, SOURCE_SCHEMAS["chat_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    sink = ChatSink(root)
    writer = reader.parquet(landing_dir).writeStream.foreachBatch(sink) \
        .option("checkpointLocation", f"{root}/_checkpoint/chat")
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        query.awaitTermination()
    return sink
