"""Readers for the feeds the jobs consume: tables in a folder (as a table or as a stream),
Kafka topics, socket and text line feeds, and watched JSON or CSV folders."""

from millrace.sources.files import read_csv_stream, read_json_stream
from millrace.sources.kafka import KAFKA_RECORD_SCHEMA, payload_text, read_kafka
from millrace.sources.lines import read_socket, read_text_stream
from millrace.sources.tables import read_table, stream_table

__all__ = [
    "read_csv_stream",
    "read_json_stream",
    "KAFKA_RECORD_SCHEMA",
    "payload_text",
    "read_kafka",
    "read_socket",
    "read_text_stream",
    "read_table",
    "stream_table",
]
