"""Stored tables keep their versions, and only complete ones count."""

import pytest

from shoplens import jobs


def test_current_items_are_stored_and_stay_the_same(spark, data_root):
    folder = f"{data_root}/odd"
    first, second = jobs.current_item_state(spark, folder), jobs.current_item_state(spark, folder)
    assert first.inputFiles() != second.inputFiles()
    assert first.count() and first.exceptAll(second).count() == second.exceptAll(first).count() == 0
