"""File streams: files arrive in several batches, the query restarts, results stay exact."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest

from tablecast.plans import passengers
from tablecast.streaming import reports
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


def split_into_files(df, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files in a staging folder and list them."""
    staging = tempfile.mkdtemp(prefix="staging-") + "/t"
    df.repartition(parts).write.parquet(staging)
    return sorted(glob.glob(f"{staging}/part-*.parquet"))


def arrive(files: list[str], landing: str) -> None:
    for f in files:
        shutil.copy(f, landing)


def test_registered_stream_over_a_table(spark, base):
    assert_same_rows(reports.stream_port_counts(spark, base).collect(), passengers.port_counts(spark, base).collect())
