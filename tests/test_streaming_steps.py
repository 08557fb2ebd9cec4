"""Micro-batch handlers give the same result whatever order the files arrive in."""

from threading import Barrier
from ordermill.plans.store import VersionedTable


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_parts_of_a_version_are_written_side_by_side(spark, scratch):
    together = Barrier(2, timeout=10)

    class Part:
        """Stands for a DataFrame whose write ends only while the other part is being written."""

        write = property(lambda self: self)

        def mode(self, _):
            return self

        def parquet(self, path):
            together.wait()

    table = VersionedTable(spark, f"{scratch}/parts")
    table.publish_parts({"orders": Part(), "reports": Part()}, tag="both")
    assert table.has_tag("both")
