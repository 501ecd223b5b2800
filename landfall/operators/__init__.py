"""DataFrame -> DataFrame operators."""

from landfall.operators.changes import (VersionedTable, snapshot_changes, upsert,
                                        version_history)
from landfall.operators.collections import schema_report, tag_source, union_by_name
from landfall.operators.components import link_components
from landfall.operators.layout import compact, preview
from landfall.operators.quality import first_failure
from landfall.operators.ranking import dense_rank_desc, top_k_per_group
from landfall.operators.sampling import stratified_sample
from landfall.operators.sequences import sessions, silence_gaps, sliding_sums

__all__ = [
    "VersionedTable", "compact", "dense_rank_desc", "first_failure", "link_components", "preview",
    "schema_report", "sessions", "silence_gaps", "sliding_sums", "snapshot_changes", "stratified_sample",
    "tag_source", "top_k_per_group", "union_by_name", "upsert", "version_history",
]
