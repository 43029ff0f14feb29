"""Tests for printing a micro-batch that is too large to collect to the driver."""

import json
import subprocess
import sys
from pathlib import Path

from skytrace.streaming.echo import MAX_CONSOLE_BYTES
from tests.builders import make_flat_row, write_dataset

# Must run as a separate Spark application so that executor output can be captured.
APPLICATION_SCRIPT = """
import sys

from skytrace.session import build_session
from skytrace.sources import layouts
from skytrace.sources.dataset import stream_table
from skytrace.sources.tables import Table
from skytrace.streaming.ingest import append_stream
from skytrace.streaming.runner import StreamOptions

folder = sys.argv[1]
settings = {"spark.driver.maxResultSize": "1m", "spark.sql.shuffle.partitions": "4"}
spark = build_session(master="local[4]", settings=settings)
spark.sparkContext.setLogLevel("OFF")
table = Table.open(spark, f"{folder}/table", layouts.FLAT)
options = StreamOptions(f"{folder}/checkpoint", echo=True)
append_stream(stream_table(spark, folder, "transponder"), table, options).finish()
"""


def test_large_batch_prints_complete_lines_without_collecting(tmp_path):
    # Synthetic callsigns, each longer than the atomic write limit of a pipe.
    callsigns = [f"{n:04}" * (MAX_CONSOLE_BYTES // 400) for n in range(200)]
    rows = [
        make_flat_row(n % 4 * 86_400, cs=callsign)
        for n, callsign in enumerate(callsigns)
    ]
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        write_dataset(tmp_path, transponder=rows),
    ]
    project_root = Path(__file__).parents[1]
    result = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr[-2000:]
    printed_rows = [
        json.loads(line) for line in result.stderr.splitlines() if line.startswith("{")
    ]
    assert sorted(row["cs"] for row in printed_rows) == callsigns
    assert "standard error: 200" in result.stderr and not result.stdout
