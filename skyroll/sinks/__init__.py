"""Where results go: the stored delays table, snapshot tables, topic writers."""

from skyroll.sinks.delay_table import FileDelayTable, JdbcDelayTable
from skyroll.sinks.snapshots import SnapshotTable

__all__ = ["FileDelayTable", "JdbcDelayTable", "SnapshotTable"]
