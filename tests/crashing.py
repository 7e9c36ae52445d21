"""Simulate a worst-case crash: after a job writes a batch but before it commits the checkpoint."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from aerolake.streaming.job import IncrementalJob


def run_with_crash(job: IncrementalJob) -> None:
    def write_then_fail(batch_df, load_id):
        job.write(batch_df, load_id)
        raise RuntimeError("rehearsed crash")

    with pytest.raises(StreamingQueryException, match="rehearsed crash"):
        replace(job, write=write_then_fail).run()
