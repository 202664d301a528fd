import os
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from barspark.functions.clock import epoch_micros
from barspark.sources.inputs import read_checked_input
from tests.support import MONDAY, make_arrow_table, bar, get_query_plan, ranges, values


def test_read_checked_input_raises_on_missing_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table("ohlc_bars", [bar(MONDAY, 1)]).drop_columns("low"),
        tmp_path / "ohlc_bars.parquet",
    )
    with pytest.raises(ValueError, match="low"):
        read_checked_input(spark, str(tmp_path), "ohlc_bars")


MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)

# Maps each source timestamp format (as a SQL expression) to the literal pushed down for a range starting at MONDAY.
TIMESTAMP_FORMATS = {
    epoch_micros(): "1748855700000000",
    "concat(replace(string(ts), ' ', 'T'), 'Z')": "2025-06-02",
    "string(ts)": "2025-06-02",
    f"timestamp_micros({epoch_micros()})": "2025-06-0",
    "ts": "2025-06-02T09:15",
}


def get_pushed_filters(df):
    return re.findall(r"PushedFilters: (.*)", get_query_plan(df))
