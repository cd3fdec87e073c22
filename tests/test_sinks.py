"""Output helpers: versioned tables."""

import os

from contrail.sinks.writers import read_current, write_table_version


def test_latest_committed_version_wins(spark, scratch):
    root = os.path.join(scratch, "table")
    write_table_version(spark.range(3), root)
    second = write_table_version(spark.range(5), root)
    assert sorted(r.id for r in read_current(spark, root).collect()) == list(range(5))
    os.makedirs(os.path.join(root, "version=99999999999999"))
    assert read_current(spark, root).count() == 5
    assert second.startswith(root)


def test_replayed_version_is_rewritten(spark, scratch):
    root = os.path.join(scratch, "snap")
    write_table_version(spark.range(2), root, version=0)
    write_table_version(spark.range(4), root, version=0)
    assert read_current(spark, root).count() == 4
