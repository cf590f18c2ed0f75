"""Property: the ordered apply equals replaying the events one by one, on generated histories."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changetide.operators.apply import apply_changes
from changetide.spec import ChangeSpec
from helpers import CHANGE_SCHEMA, PAYLOAD_SCHEMA, replay, to_spark_rows

SPEC = ChangeSpec(keys=("k1", "k2"), offset="lsn", sequence="seq", operation="op",
                  metadata=("lsn", "seq", "op"))

events = st.lists(
    st.tuples(
        st.integers(1, 12),                      # offset (transaction)
        st.integers(0, 3),                       # statement inside it
        st.sampled_from([1, 2, 3, 4, 9]),        # delete, insert, before, after, unknown
        st.integers(0, 2),                       # key part 1
        st.sampled_from(["a", "b"]),             # key part 2
        st.integers(-50, 50),                    # amount
        st.sampled_from([None, "", " x ", "ü"]),  # note
    ),
    max_size=30,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=events, seed_keys=st.sets(st.tuples(st.integers(0, 2), st.sampled_from(["a", "b"])), max_size=4))
def test_ordered_apply_is_a_replay(spark, log, seed_keys):
    # Rows sharing (offset, statement, operation) are exact copies, as in a change table.
    first = {}
    for row in log:
        first.setdefault(row[:3], row)
    log = [first[row[:3]] for row in log]
    base_rows = [(k1, k2, Decimal(0), "seed") for k1, k2 in sorted(seed_keys)]
    base = spark.createDataFrame(base_rows, PAYLOAD_SCHEMA)
    changes = spark.createDataFrame(to_spark_rows(log), CHANGE_SCHEMA)
    got = {(r.k1, r.k2): (r.amount, r.note) for r in apply_changes(base, changes, SPEC).collect()}
    want = replay(
        {(k1, k2): (a, n) for k1, k2, a, n in base_rows},
        [(o, s, op, k1, k2, Decimal(a) / 10000, n) for o, s, op, k1, k2, a, n in log],
    )
    assert got == want
