"""Readers see whole versions only, and earlier ones keep their rows."""

from __future__ import annotations

import pytest

from delaylens.plans import versions
from delaylens.plans.refresh import PUBLISHED


def test_a_stopped_run_stays_invisible(spark, scratch):
    def writing(rows, stop_after=len(PUBLISHED)):
        def write(warehouse):
            for name in PUBLISHED[:stop_after]:
                warehouse.overwrite(spark.range(rows), name)
            if stop_after < len(PUBLISHED):
                raise InterruptedError
        return write

    def newest():
        return [r.row_count for r in versions.open_version(spark, scratch).row_counts(PUBLISHED).collect()]

    with pytest.raises(LookupError):
        versions.open_version(spark, scratch)
    assert versions.publish_version(spark, scratch, writing(3)) == 1
    with pytest.raises(InterruptedError):
        versions.publish_version(spark, scratch, writing(7, stop_after=3))
    assert newest() == [3] * 5
    assert versions.publish_version(spark, scratch, writing(0)) == 2
    assert newest() == [0] * 5
    sizes = {(r.version, r.table_name): r.row_count for r in versions.version_sizes(spark, scratch).collect()}
    assert sizes == {(v, name): rows for v, rows in ((1, 3), (2, 0)) for name in PUBLISHED}
    with pytest.raises(LookupError):
        versions.open_version(spark, scratch, 3)
