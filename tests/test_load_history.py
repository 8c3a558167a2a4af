"""Headline counts that grow load by load, and hourly counts of a running stream."""

import datetime
import json
import os

from reviewlake.operators import load_history
from reviewlake.schema import RAW_FIELDS
from reviewlake.streaming import hourly


def test_new_loads_are_added_and_known_ones_left_alone(spark, scratch):
    header = "\t".join(RAW_FIELDS)
    # Made-up review lines; customers are missing from the header of the last file.
    line = lambda i, customer: "\t".join({"review_id": f"R{i}", "customer_id": customer, "star_rating": "5"}.get(f, f) for f in RAW_FIELDS)
    first = [("b", 1, header), ("b", 2, line(1, "")), ("b", 3, line(2, "c")), ("a", 1, header)]
    later = [("c", 1, header.replace("customer_id", "other")), ("c", 2, line(2, "c")), ("c", 3, line(2, "c"))]
    schema = "source_file string, line_no long, line string"
    history = os.path.join(scratch, "history")
    load_history.add_loads(spark.createDataFrame(first, schema), history)
    load_history.add_loads(spark.createDataFrame(first + later, schema), history)
    found = [tuple(r) for r in load_history.headline_history(spark, history).orderBy("source_file").collect()]
    assert found == [("a", 0, 0, 0, 0), ("b", 2, 2, 1, 2), ("c", 4, 2, 1, 3)]
