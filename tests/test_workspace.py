"""Intermediate files go when a block ends, and only those written inside it."""

import os
from urllib.parse import urlparse

import pytest

from staffline.workspace import intermediate_files, spooled


def folder(df) -> str:
    return os.path.dirname(urlparse(df.inputFiles()[0]).path)


def test_files_of_a_block_are_removed_and_others_stay(spark):
    before = spooled(spark.range(3), "test")
    with intermediate_files(spark):
        outer = spooled(spark.range(4), "test")
        with intermediate_files(spark):
            inner = folder(spooled(spark.range(5), "test"))
        assert not os.path.exists(inner)
        assert outer.count() == 4
        outer = folder(outer)
    after = spooled(spark.range(6), "test")
    assert not os.path.exists(outer)
    assert (before.count(), after.count()) == (3, 6)


def test_files_go_when_the_job_fails(spark):
    with pytest.raises(ZeroDivisionError), intermediate_files(spark):
        path = folder(spooled(spark.range(3), "test"))
        1 / 0
    assert not os.path.exists(path)
