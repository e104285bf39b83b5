"""Address history merged batch by batch, on made-up changes."""

import datetime as dt
import tempfile

from caredock.plans import history
from caredock.sources.tables import TableStore

ROWS = [
    (1, 20250101, 1, "Elm 1", dt.date(2025, 1, 1)),
    (2, 20250101, 2, "Oak 2", dt.date(2024, 12, 1)),
    (3, 20250115, 1, "Elm 3", dt.date(2025, 1, 10)),
    (4, 20250120, 1, "Elm 2", dt.date(2025, 1, 5)),  # late: it splits the first version
    (5, 20250120, 3, None, dt.date(2025, 1, 20)),
    (6, 20250202, 2, "Oak 2", dt.date(2025, 2, 1)),  # no change of address
]


def rows(df):
    return sorted(map(tuple, df.select("patient_id", "valid_from", "address", "valid_to", "is_current").collect()), key=str)


def test_every_batch_leaves_the_full_history_so_far(spark):
    log = spark.createDataFrame(ROWS, "_seq long, batch_id int, patient_id long, address string, effective_date date")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for last in (20250101, 20250115, 20250120, 20250202):
        so_far = log.filter(log.batch_id <= last)
        got = history.scd2_incremental(spark, so_far, root, per="month")
        assert rows(got) == rows(history.scd2_patient_addresses(so_far))
    assert TableStore(spark, root).batches_done() == {20250101, 20250115, 20250120, 20250202}
    by_batch = history.scd2_incremental(spark, log, tempfile.mkdtemp(prefix="run-", dir="/tmp"), per="batch")
    assert rows(by_batch) == rows(history.scd2_patient_addresses(log))
