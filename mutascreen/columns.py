"""Column names shared by the jobs and the declared input schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Group keys of the full statistics, in output order.
KEYS = ("screen_id", "gene", "tissue", "moa", "name", "family_types", "family_names", "approved")
# Group keys of the reduced statistics.
FOUR_KEYS = ("screen_id", "gene", "tissue", "moa")
# Dose-response curve measures that are summarised.
MEASURES = ("lower_limit", "slope", "r2", "auc", "ec50", "ic50")
# Summary functions, in output order: all averages, then minima, then maxima.
STAT_FUNCS = ("avg", "min", "max")

# Columns removed from the enriched responses.
DROPPED_RESPONSE_COLUMNS = ("smiles", "upper_limit", "passed_str_profiling", "row_name", "phase")
# Columns of the enriched responses that serve as filter keys.
RESPONSE_FILTER_COLUMNS = (
    "depmap_id", "targets", "moa", "tissue", "screen_id", "name", "family_types", "family_names", "approved",
)
# Section marker of the approved-therapy pages, trailing space included.
APPROVAL_MARKER = "Targeted therapy approved for "

LEVEL = "value"
CASE_LEVEL = 2.0
CONTROL_LEVEL = 0.0


def stat_names(measures=MEASURES, funcs=STAT_FUNCS) -> list[str]:
    """``avg_<m>`` for every measure, then ``min_<m>``, then ``max_<m>``."""
    return [f"{f}_{m}" for f in funcs for m in measures]


S, D, B, L, TS, I = T.StringType(), T.DoubleType(), T.BooleanType(), T.LongType(), T.TimestampType(), T.IntegerType()

# Columns each raw input must carry, with their types. Other columns pass through.
RESPONSES_REQUIRED = {
    "broad_id": S, "depmap_id": S, "ccle_name": S, "screen_id": S,
    "lower_limit": D, "slope": D, "r2": D, "auc": D, "ec50": D, "ic50": D,
    "name": S, "moa": S, "target": S, "passed_str_profiling": B,
    "row_name": S, "measured_at": TS, "loaded_at": TS,
}
# Columns the enriched responses drop; when present they must have these types.
RESPONSES_OPTIONAL = {
    "upper_limit": D, "disease_area": S, "indication": S, "smiles": S, "phase": S,
}
MATRIX_LINES_REQUIRED = {"file_name": S, "released_at": TS, "line_no": L, "line": S}
LIGANDS_REQUIRED = {"family_type": S, "family_name": S, "ligand_name": S}
PAGES_REQUIRED = {"page_id": L, "fetched_at": TS, "text": S}

# Input table names inside a tables folder.
RESPONSES = "screen_responses"
MATRIX_LINES = "matrix_lines"
LIGANDS = "ligand_interactions"
PAGES = "approval_pages"
