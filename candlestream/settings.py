"""Settings of the ingest jobs: where the topic and the table live and how the streams are triggered."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TopicSettings:
    """Where the update topic lives.

    ``fmt`` is ``"kafka"`` on a cluster with the Kafka connector, or a file format such as ``"parquet"`` for a topic
    landed as files (one row per message, with a binary ``value`` column). ``max_offsets_per_trigger`` bounds a
    micro-batch: messages with Kafka, files with a file format.
    """

    fmt: str = "kafka"
    path: str | None = None
    brokers: str = "localhost:9092"
    topic: str = "data.asset_prices"
    starting_offsets: str = "latest"
    max_offsets_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        if self.fmt == "kafka":
            opts = {
                "kafka.bootstrap.servers": self.brokers,
                "subscribe": self.topic,
                "startingOffsets": self.starting_offsets,
            }
            if self.max_offsets_per_trigger:
                opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
            return {**opts, **self.options}
        return dict(self.options)

    def writer_options(self) -> dict[str, str]:
        if self.fmt == "kafka":
            return {"kafka.bootstrap.servers": self.brokers, "topic": self.topic, **self.options}
        return dict(self.options)


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and output mode of a streaming query; ``available_now`` drains the input and stops."""

    output_mode: str = "append"
    processing_time: str | None = None
    available_now: bool = False

    def apply(self, writer):
        writer = writer.outputMode(self.output_mode)
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer


# The console preview fires every ten seconds in append mode.
CONSOLE_STREAM = StreamSettings(output_mode="append", processing_time="10 seconds")
# The table sink sets no trigger: the next batch starts as soon as the previous one ends.
TABLE_STREAM = StreamSettings(output_mode="append")
