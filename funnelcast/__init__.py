"""funnelcast: funnel and segment analytics on Spark.

Given an event log (one row per event: user, step name, client time and any
attribute columns) and an ordered list of funnel steps, funnelcast computes
how many users reach each step, where they drop off, the same funnel for every
first-touch segment of each attribute, and which segments diverge from the
population. Everything is expressed as DataFrame operations so that Catalyst
plans it and the work is distributed; nothing is collected except small
configuration rows and the explicit findings export.
"""

from funnelcast.spec import FunnelSpec, load_definition

__all__ = ["FunnelSpec", "load_definition"]
__version__ = "0.1.0"
