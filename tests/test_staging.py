"""Stored intermediates go with the job that wrote them, and only those."""

from __future__ import annotations

import os

import pytest

from campaignkit.sources.staging import removing_stages, stage


def _folder(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_stages_of_a_block_go_when_it_ends(spark):
    kept = stage(spark.range(3), "kept")
    with removing_stages(spark):
        outer = _folder(stage(spark.range(4), "outer"))
        with removing_stages(spark):
            inner = _folder(stage(spark.range(5), "inner"))
        assert os.path.exists(outer) and not os.path.exists(inner)
    assert not os.path.exists(outer)
    assert kept.count() == 3


def test_stages_of_a_failed_job_go_too(spark):
    with pytest.raises(RuntimeError), removing_stages(spark):
        folder = _folder(stage(spark.range(2), "numbers"))
        raise RuntimeError("stopped on purpose")
    assert not os.path.exists(folder)
