"""Progress logging for streaming queries, so that dropped messages do not go unnoticed."""

import logging

from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

_log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs one line per micro-batch, and a warning if the watermark dropped any rows.

    Register it with `spark.streams.addListener`.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _log.info("query %s started", event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        batch_label = f"query {progress.id}, batch {progress.batchId}"
        state_rows = sum(state.numRowsTotal for state in progress.stateOperators)
        _log.info(
            "%s: %d ms, %d rows of state",
            batch_label,
            progress.batchDuration,
            state_rows,
        )
        if any(state.numRowsDroppedByWatermark for state in progress.stateOperators):
            _log.warning(
                "%s: dropped messages that came too far out of order", batch_label
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        _log.info("query %s ended", event.id)
