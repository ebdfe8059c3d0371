"""Fixtures that exercise large-scale code paths on small test corpora."""

import pytest

from laneledger.llm.exchange import FAN_OUT, RECORDS_PER_BUCKET
from laneledger.llm.metric_join import REGION_ROWS
from laneledger.llm.union_find import LINKS_PER_BLOCK
from laneledger.operators.joins import BROADCAST_LIMIT


@pytest.fixture
def as_if_huge(configure) -> None:
    """Disable broadcasts, force a two-stage shuffle and lower the per-task size limits."""
    configure(
        {
            BROADCAST_LIMIT: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            RECORDS_PER_BUCKET: "6000",
            FAN_OUT: "4",
            REGION_ROWS: "12",
            LINKS_PER_BLOCK: "20",
        }
    )


@pytest.fixture(params=["small", "as_if_huge"])
def either_scale(request) -> None:
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
