import math

import numpy as np
import pytest
from txnrisk.queries import preparation
from txnrisk.sources.tables import read_table


@pytest.mark.parametrize("query", [preparation.split_random, preparation.split_exact])
def test_split_holds_out_about_20_percent_per_file_and_class(spark, small_data, query):
    rows = query(spark, small_data).toPandas().assign(everything=0)
    assert (
        len(rows)
        == rows.txn_id.nunique()
        == read_table(spark, small_data, "card_txns").count()
    )
    for column in ("everything", "file_id", "is_fraud"):
        for _, subsets in rows.groupby(column).subset:
            if len(subsets) >= 100:
                assert abs(
                    (subsets == "test").sum() - len(subsets) / 5
                ) <= 2 * math.sqrt(len(subsets))
