"""Trained models that other jobs apply, and tag lookups through stored signatures."""

import numpy as np
import pytest
from conftest import assert_same_rows

from quarry.operators import tags
from quarry.plans import graph_tags_shapes
from quarry.plans.reference_sql import reference_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lookup_of_all_words(spark, which, request):
    root = request.getfixturevalue(which)
    assert_same_rows(graph_tags_shapes.interest_lookup(spark, root), root, reference_sql()["interest_lookup"])


def test_lookup_confirms_tags_with_equal_bits(spark):
    """Made-up nodes whose tags share their first four bytes, which alone make the bits."""
    rows = [(1, 1, "travel|travels|travel", "a"), (2, 1, "trav|Travel", "b"), (3, 1, "travel", "c"), (3, 2, "chess", "c"), (4, 1, None, "d")]
    signed = tags.signed_nodes(spark.createDataFrame(rows, "node_id long, updated_at int, interests string, handle string"))
    keys = spark.createDataFrame([("travel",), ("travel",), ("trave",), (None,), ("chess",), ("",)], "key string")
    assert sorted((r.key, r.node_id) for r in tags.interest_lookup(keys, signed).collect()) == [("chess", 3), ("travel", 1)]
