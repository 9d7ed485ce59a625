"""Readers for the ack topic, the sync log, the machine table and terminal times."""

from ackrelay.sources.tables import (
    read_ack_records,
    read_machines,
    read_sync_log,
    read_terminal_times,
    table_path,
)

__all__ = ["read_ack_records", "read_machines", "read_sync_log", "read_terminal_times", "table_path"]
