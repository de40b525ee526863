"""Funnel specification: the steps, columns and thresholds of one analysis."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Defaults of the divergence scan: minimum first-step users of a segment, and
# the end-to-end and step-level conversion gaps (fractions) that flag it.
DEFAULT_MIN_SEGMENT_SIZE = 500
DEFAULT_MIN_CONVERSION_DELTA = 0.04
DEFAULT_MIN_STEP_DELTA = 0.02
# Drop-off rate above which a step is highlighted in a readout.
DEFAULT_HIGH_DROP_OFF = 0.40
# First-step users below which an attribute value counts as a small segment.
DEFAULT_SMALL_SEGMENT_THRESHOLD = 500


@dataclass(frozen=True)
class FunnelSpec:
    """What to analyse and how the event columns are named.

    steps: ordered funnel step names, matched by exact text.
    attributes: attribute columns to segment by, in request order.
    time_col: client event time, either text (parsed strictly as ISO 8601)
        or a timestamp column.
    tiebreak_col: column that orders events with equal times (first touch).
    """

    steps: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    user_col: str = "user_id"
    step_col: str = "step_name"
    time_col: str = "timestamp"
    tiebreak_col: str | None = "event_id"
    min_segment_size: int = DEFAULT_MIN_SEGMENT_SIZE
    min_conversion_delta: float = DEFAULT_MIN_CONVERSION_DELTA
    min_step_delta: float = DEFAULT_MIN_STEP_DELTA
    funnel_id: int | None = None
    name: str | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        steps = tuple(self.steps or ())
        if not steps:
            raise ValueError("Name at least one funnel step.")
        if len(set(steps)) != len(steps):
            raise ValueError(f"step_order repeats a step: {list(steps)}")
        object.__setattr__(self, "steps", steps)
        # Repeated attributes are analysed once, in first-request order.
        object.__setattr__(self, "attributes", tuple(dict.fromkeys(self.attributes or ())))

    @property
    def n_steps(self) -> int:
        return len(self.steps)

    @property
    def first_step(self) -> str:
        return self.steps[0]

    @property
    def last_step(self) -> str:
        return self.steps[-1]

    def with_(self, **changes) -> "FunnelSpec":
        return replace(self, **changes)

    def resolve_attributes(self, events: DataFrame) -> tuple[str, ...]:
        """Requested attributes that exist in ``events``, in request order.

        Missing ones are skipped silently, as the analysis only reports on
        columns it can see. Only the schema is consulted; no job runs.
        """
        present = set(events.columns)
        return tuple(a for a in self.attributes if a in present)


def load_definition(definitions: DataFrame, funnel_id: int, **overrides) -> FunnelSpec:
    """Build a FunnelSpec from one row of a saved funnel-definitions table.

    The definitions table is small configuration (one row per saved
    analysis), so reading the selected row to the driver is cheap. Null
    thresholds fall back to the defaults. Raises ValueError for an unknown
    id or an invalid step list.
    """
    rows = definitions.where(F.col("funnel_id") == F.lit(funnel_id)).limit(2).collect()
    if not rows:
        raise ValueError(f"no funnel definition with id {funnel_id}")
    row = rows[0].asDict()

    def _or(value, default):
        return default if value is None else value

    params = dict(
        steps=tuple(row.get("step_order") or ()),
        attributes=tuple(row.get("attribute_columns") or ()),
        min_segment_size=int(_or(row.get("min_segment_size"), DEFAULT_MIN_SEGMENT_SIZE)),
        min_conversion_delta=float(_or(row.get("min_conversion_delta"), DEFAULT_MIN_CONVERSION_DELTA)),
        min_step_delta=float(_or(row.get("min_step_delta"), DEFAULT_MIN_STEP_DELTA)),
        funnel_id=int(row["funnel_id"]),
        name=row.get("funnel_name"),
    )
    params.update(overrides)
    return FunnelSpec(**params)
