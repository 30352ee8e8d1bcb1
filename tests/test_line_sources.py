"""A watched folder of text files, read with an interval trigger and printed to the console."""

from __future__ import annotations

import time

from millrace.plans.console import short
from millrace.sources.lines import read_text_stream
from millrace.streaming.sinks import console_sink


def test_lines_of_new_files_reach_the_console(spark, tmp_path):
    folder, checkpoint = tmp_path / "in", str(tmp_path / "checkpoint")
    folder.mkdir()
    (folder / "a.txt").write_text("pen\na long line\n\n")
    query = console_sink(short(read_text_stream(spark, str(folder), 1)), checkpoint, trigger={"processingTime": "1 second"})
    try:
        (folder / "b.txt").write_text("cup\n")
        until = time.time() + 60
        while time.time() < until and sum(p.numInputRows for p in query.recentProgress) < 4:
            time.sleep(0.2)
        batches = [p for p in query.recentProgress if p.numInputRows]
        assert [p.numInputRows for p in batches] == [3, 1] and batches[0].sink.description.startswith("org.apache.spark.sql.execution.streaming.Console")
    finally:
        query.stop()
