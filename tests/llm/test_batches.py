"""Tests that ``map_groups`` passes complete groups regardless of Arrow batch boundaries."""

import pyarrow as pa

from tablewarden.llm.batches import group_sizes, map_groups, arrow_offsets
from tablewarden.runtime.session import settings
from tests.support import frame


def test_map_groups_passes_complete_sorted_groups(spark):
    def collect_group_ids(batch):
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays(
                    arrow_offsets(group_sizes(batch["key"])), batch["id"]
                )
            }
        )

    df = frame(
        spark,
        "key int, id int",
        [(key, -i) for key in range(1, 12) for i in range(key)],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = sorted(
            map_groups(df, "key", ["id"], collect_group_ids, "ids array<int>").collect()
        )
    assert actual == [(list(range(1 - key, 1)),) for key in range(11, 0, -1)]
