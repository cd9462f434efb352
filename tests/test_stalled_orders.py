"""Alerts on orders without a next status.  All events are made up and arrive in
different batches; the alerts must be those of one look at the whole log."""

import random

import pytest

from orderlake.streaming.stalled_orders import STREAM_STALLED_ORDERS_SQL, stream_stalled_orders_job
from tests.compare import assert_same_rows
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(stream_stalled_orders_job(spark, data_dir).toPandas(), duck(data_dir).sql(STREAM_STALLED_ORDERS_SQL).df())


def found(alerts):
    return sorted((r.order_id, r.offset) for r in alerts.collect())
