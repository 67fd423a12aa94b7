"""Streaming results must match batch results for any arrival order and after any failed write."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from riskgauge.plans.sentiment import supplied_tone_model
from riskgauge.plans.verdicts import load_risk_model
from riskgauge.runtime import get_shared_dir
from riskgauge.sources.files import list_names
from riskgauge.streaming.predictions import VerdictCountStream
from tests import awkward_tables
from tests.support import collect_sorted_tuples


def test_late_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    stream = VerdictCountStream(spark, str(tmp_path))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for entry_id, written_at in enumerate([datetime(2024, 6, 1), datetime(2021, 6, 1)]):
        entry = (
            entry_id,
            f"S{entry_id}",
            date(2021, 5, 31),
            2,
            None,
            None,
            None,
            written_at,
        )
        path = landing_dir / f"{entry_id}.parquet"
        pq.write_table(awkward_tables.table("risk_log", [entry]), path)
        os.utime(path, (written_at.timestamp(), written_at.timestamp()))
        stream.catch_up(str(landing_dir))
    assert collect_sorted_tuples(stream.result(), "high_count") == [(2,)]
