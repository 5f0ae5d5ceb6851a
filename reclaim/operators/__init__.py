"""General DataFrame operators, parameterised by column names; none runs an action."""

from reclaim.operators.ranking import first_per_key, top_per_key
from reclaim.operators.changes import row_changes
from reclaim.operators.intervals import join_points
from reclaim.operators.indicators import active_indicators
from reclaim.operators.routing import route_rows, tag_route
from reclaim.operators.unions import union_all_columns, union_shared_columns

__all__ = [
    "active_indicators",
    "first_per_key",
    "join_points",
    "route_rows",
    "row_changes",
    "tag_route",
    "top_per_key",
    "union_all_columns",
    "union_shared_columns",
]
