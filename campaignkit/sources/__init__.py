"""Reading the inputs: declared schemas, newest loads and snapshot days."""

from campaignkit.sources.tables import Inputs, latest_load, read_table, snapshot_on

__all__ = ["Inputs", "latest_load", "read_table", "snapshot_on"]
