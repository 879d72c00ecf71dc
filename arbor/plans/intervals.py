"""The stored downline index: each campaign's sponsor forest, numbered once for later range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbor.operators.intervals import interval_numbers
from arbor.operators.upline import upline
from arbor.plans.common import CURRENT_ROSTER_SQL, roster
from arbor.plans.hierarchy import output_folder
from arbor.sources.storage import write_table


def downline_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the current roster's forest and store it by campaign, sorted by position.

    ``arbor.operators.intervals.downline_range`` reads a member's downline from it.
    """
    out = out_dir or output_folder(spark, "downline-index")
    numbers = interval_numbers(upline(roster(spark, data_dir).select("campaign", "id", "sponsor_id")))
    # Ranges of positions lie together in the files, so a range read skips the rest.
    write_table(numbers.repartitionByRange("campaign", "position").sortWithinPartitions("campaign", "position"), f"{out}/index", None)
    return spark.read.schema(numbers.schema).parquet(f"{out}/index")


DOWNLINE_INDEX_SQL = f"""
WITH RECURSIVE cur AS ({CURRENT_ROSTER_SQL}),
tree(campaign, id, level, above, path) AS (
  SELECT c.campaign, c.id, 1, c.sponsor_id, [c.id]
  FROM cur c LEFT JOIN cur p ON p.campaign = c.campaign AND p.id = c.sponsor_id WHERE p.id IS NULL
  UNION ALL
  SELECT c.campaign, c.id, t.level + 1, t.above, list_append(t.path, c.id)
  FROM tree t JOIN cur c ON c.campaign = t.campaign AND c.sponsor_id = t.id),
numbered AS (SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY above NULLS LAST, path) AS position FROM tree),
ends AS (SELECT campaign, member AS id, max(position) AS last_position
         FROM (SELECT campaign, position, unnest(path) AS member FROM numbered) GROUP BY ALL)
SELECT c.campaign, c.id, n.level, n.position, e.last_position
FROM cur c LEFT JOIN numbered n USING (campaign, id) LEFT JOIN ends e USING (campaign, id)
"""
