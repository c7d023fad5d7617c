"""Process all write requests as a single ordered stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitmetry.jobs.intake import apply_requests
from pitmetry.session import materialize
from pitmetry.sources.store import Store
from pitmetry.streaming.runner import start


def start_change_replay(
    requests: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that applies requests from all routes. Each sees the brands and machines created by earlier ones.

    All pending requests form one micro-batch and are applied in order of arrival time. A late request can't
    claim a name that was already assigned, and never overwrites a more recent limit update.
    """
    return start(
        requests,
        store,
        "change_replay",
        lambda batch_df, _: apply_requests(store, materialize(batch_df)),
        every,
    )
