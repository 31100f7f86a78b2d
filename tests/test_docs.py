"""Tests that the documentation lists exactly the available jobs."""

import re
from pathlib import Path

from cartload.jobs import STREAM_JOBS, discover_batch_jobs


def test_documented_jobs_match_available_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| \[`(\w+)`\]", jobs_doc, re.MULTILINE)) == {
        *discover_batch_jobs(),
        *STREAM_JOBS,
    }
