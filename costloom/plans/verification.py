"""Post-run check that both price masters are in sync with the additive costs."""

import logging

from costloom.operators.masters import MASTERS
from costloom.operators.reconcile import sync_status
from costloom.sources.store import Source
from costloom.sources.workspace import WrittenTable, materialize

log = logging.getLogger(__name__)


def check_sync(source: Source) -> WrittenTable:
    """Compute `sync_status` and log an alert for each master that is out of sync.

    The result's `tallies` contain each master's out-of-sync row count, keyed by table name, and the number
    of `alerts`.
    """
    status = sync_status(
        source.table("pri"), **{table: source.table(table) for table in MASTERS}
    )
    count_exprs = {
        table: f"sum(if(target_table = '{table}', not_synced_rows, 0))"
        for table in MASTERS
    }
    result = materialize(status, alerts="count_if(alert)", **count_exprs)
    for table in MASTERS:
        if result.tallies[table]:
            log.warning(
                "ALERT: %s does not reflect %d additive prices",
                table,
                result.tallies[table],
            )
    return result
