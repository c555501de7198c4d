"""Marketplace campaign analytics on Spark.

The package turns raw order lines, daily catalogue and shop snapshots and a
handful of versioned lookup tables into the campaign preparation report: per
product variant the offer prices seen in a look-back window, sales split by
kind of day, stock, status and shop standing, restricted to what a staff user
may see.  Everything is expressed with DataFrame operations so that Catalyst
plans it and the work spreads over the cluster.
"""

from campaignkit.params import Corrections, ReportParams

__all__ = ["Corrections", "ReportParams"]
