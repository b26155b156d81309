"""Jobs that run at the same time."""

from threading import Barrier

import numpy as np
from tessera.session import run_together


def test_items_run_at_the_same_time_and_keep_their_order(spark):
    meet = Barrier(3, timeout=60)

    def count(n):
        meet.wait()
        return spark.range(n).count()

    assert run_together(spark, count, [5, 3, 4], at_once=3) == [5, 3, 4]
