"""The Kafka source and sink adapters pass the right options.

The Kafka connector is not on this classpath, so a recording stand-in replaces
Spark's reader and writer builders.
"""

from __future__ import annotations

from shopwindow.sinks.files import write_to_kafka
from shopwindow.sources.streams import kafka_batch, kafka_stream


class Recorder:
    """Records builder calls and returns itself, like DataStreamReader/DataFrameWriter."""

    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.calls.append((name, args))
            return self
        return call

    def options_set(self):
        return {args[0]: args[1] for name, args in self.calls if name == "option"}


class FakeSession:
    def __init__(self):
        self.readStream = Recorder()
        self.read = Recorder()


def test_stream_source_subscribes_to_one_topic():
    # Broker addresses below are made up; nothing connects to them.
    spark = FakeSession()
    kafka_stream(spark, "b1:9092,b2:9092", "storefront-activity", max_offsets_per_trigger=5000)
    assert ("format", ("kafka",)) in spark.readStream.calls
    assert spark.readStream.options_set() == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "storefront-activity",
        "startingOffsets": "latest", "maxOffsetsPerTrigger": "5000"}
    assert spark.readStream.calls[-1][0] == "load"


def test_batch_source_reads_an_offset_range():
    spark = FakeSession()
    kafka_batch(spark, "b1:9092", "t", starting_offsets="earliest", ending_offsets="latest")
    assert spark.read.options_set() == {"kafka.bootstrap.servers": "b1:9092", "subscribe": "t",
                                        "startingOffsets": "earliest", "endingOffsets": "latest"}


def test_sink_publishes_key_and_value_to_the_topic():
    class FakeFrame:
        def __init__(self):
            self.selected = None
            self.write = Recorder()

        def select(self, *cols):
            self.selected = cols
            return self

    frame = FakeFrame()
    write_to_kafka(frame, "b1:9092", "storefront-activity")
    assert frame.selected == ("key", "value")
    assert ("format", ("kafka",)) in frame.write.calls
    assert frame.write.options_set() == {"kafka.bootstrap.servers": "b1:9092",
                                         "topic": "storefront-activity"}
    assert frame.write.calls[-1][0] == "save"
